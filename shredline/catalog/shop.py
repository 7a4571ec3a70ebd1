"""An offset-paginated product catalogue, with reviews nested in each product."""

from shredline.plans import (
    Endpoint,
    Field,
    Landing,
    Model,
    OffsetPaging,
    Service,
    fields,
)

PRODUCT = Model(
    "products",
    [
        Field("id", "int", "root.id", key=True),
        *fields("int", "stock weight minimumOrderQuantity"),
        *fields("str", "title description category sku"),
        *fields(
            "str",
            "warrantyInformation shippingInformation availabilityStatus returnPolicy",
        ),
        *fields("str", "barcode qrCode", under="root.meta"),
        *fields("str", "thumbnail"),
        *fields("str", "brand", optional=True),
        *fields("float", "price discountPercentage rating"),
        *fields(
            "float", "width height depth", under="root.dimensions", prefix="dimensions_"
        ),
        *fields("list", "tags images"),
        *fields("time", "createdAt updatedAt", under="root.meta"),
    ],
)

REVIEW = Model(
    "reviews",
    [
        Field("product_id", "int", "root.id", key=True),
        Field("reviewer_name", "str", "root.reviews[*].reviewerName", key=True),
        *fields("int", "rating", under="root.reviews[*]"),
        *fields("str", "comment reviewerEmail", under="root.reviews[*]"),
        *fields("time", "date", under="root.reviews[*]"),
    ],
)

SERVICE = Service(
    "shop",
    [
        Endpoint(
            "products",
            [PRODUCT, REVIEW],
            Landing("product_pages", request_column="page_offset"),
            entrypoint="products",
        )
    ],
    base_url="https://shop.example",
    sources=["shop-main"],
    paging=OffsetPaging(page_size=10, block_pages=5),
)
