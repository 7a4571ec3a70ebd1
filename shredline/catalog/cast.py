"""A GraphQL service that lists the characters of a show."""

from shredline.plans import Endpoint, Field, Landing, Model, Service, fields

CHARACTER = Model(
    "characters",
    [Field("id", "int", "root.id", key=True), *fields("str", "name status species")],
)

SERVICE = Service(
    "cast",
    [
        Endpoint(
            "characters",
            [CHARACTER],
            Landing("character_responses"),
            entrypoint="data.characters.results",
            path="graphql",
            body={"query": "{ characters { results { id name status species } } }"},
        )
    ],
    base_url="https://cast.example",
    sources=["cast-main"],
)
