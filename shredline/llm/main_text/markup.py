"""HTML tag categories and the keywords that sites commonly use to identify page sections."""

import re

# Raw text elements (content is not markup), void elements (no content) and elements with no visible text.
RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
DOCUMENT_TAGS = frozenset("body head html".split())

# Block-level elements, grouped into the categories that the model distinguishes.
BLOCK_GROUPS = {
    "root": "",
    "text": "",
    "division": "center details div hgroup",
    "section": "section",
    "main": "main",
    "article": "article",
    "header": "header",
    "furniture": "address aside dialog footer menu nav search",
    "form": "fieldset form legend",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "dl ol ul",
    "item": "dd dt li",
    "quote": "blockquote figcaption figure pre",
    "table": "table tbody tfoot thead tr",
    "cell": "caption td th",
}
GROUP = {name: index for index, name in enumerate(BLOCK_GROUPS)}
GROUP_OF_TAG = {
    tag: GROUP[name] for name, tags in BLOCK_GROUPS.items() for tag in tags.split()
}

# Start tag -> (elements it implicitly closes, scope boundaries). An element stays open if a scope
# boundary was opened inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ol", "ul", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
}

# Keywords matched against an element's class, id or role.
BOILERPLATE_NAMES = """
    ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright discussion disqus foot footer gdpr legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended related
    replies reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe tags teaser
    toolbar topbar trending widget
""".split()
CONTENT_NAMES = "article body content entry main post prose story text".split()
HEADER_NAMES = "head header top".split()

# Phrases typical of notices, ads and comment sections, in English, German, French and Spanish.
BOILERPLATE_CUES = (
    *(
        "©",
        "accept",
        "advertisement",
        "all rights reserved",
        "comment",
        "cookie",
        "log in",
        "newsletter",
    ),
    *(
        "posted by",
        "privacy",
        "read more",
        "related",
        "reply",
        "said:",
        "says:",
        "share",
        "sign in",
        "sign up",
    ),
    *(
        "sponsored",
        "subscribe",
        "wrote:",
        "anzeige",
        "impressum",
        "kommentar",
        "publicité",
        "comentario",
        "publicidad",
    ),
)
CUE_PATTERN = re.compile("|".join(map(re.escape, BOILERPLATE_CUES)))
