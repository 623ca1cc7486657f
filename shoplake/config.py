"""Defaults of the shop: attribute ids, scopes and URL prefixes.

Every job takes these as parameters; the values below are the shop's usual
ones and match the attribute dictionary the jobs read.
"""

from __future__ import annotations

from dataclasses import dataclass

# Entity type of products in the attribute dictionary.
PRODUCT_ENTITY_TYPE = 4

# Store 0 holds default values; a store view's row overrides it.
DEFAULT_STORE = 0
STORE_VIEW = 1
STORE_VIEWS = (1, 2, 3)

# Attribute ids used by the feed and the line repair.
NAME_ATTRIBUTE = 71
DESCRIPTION_ATTRIBUTE = 72
WEIGHT_ATTRIBUTE = 80
GALLERY_ATTRIBUTE = 88
STATUS_ATTRIBUTE = 96
URL_KEY_ATTRIBUTE = 97
VISIBILITY_ATTRIBUTE = 102

# Status value meaning "enabled"; visibility value meaning "not visible individually".
STATUS_ENABLED = 1
VISIBILITY_NOT_VISIBLE = 1

# Price index scope of the feed.
CUSTOMER_GROUP = 1
WEBSITE = 1

# Prefixes that turn a rewrite path or an image path into a full link.
PAGE_URL_PREFIX = "https://example.com/en_us/"
IMAGE_URL_PREFIX = "https://cdn.example.com/media/catalog/product/full"

# Product type of a parent line that must have a child line.
CONFIGURABLE = "configurable"

# Codes of the attribute sheet, in column order.
SHEET_CODES = ("name", "description", "price", "special_price")

# Sales rule of the coupon report.
COUPON_RULE = 82


@dataclass(frozen=True)
class FeedConfig:
    """Parameters of the product feed."""

    store_id: int = STORE_VIEW
    default_store: int = DEFAULT_STORE
    customer_group_id: int = CUSTOMER_GROUP
    website_id: int = WEBSITE
    name_attribute: int = NAME_ATTRIBUTE
    description_attribute: int = DESCRIPTION_ATTRIBUTE
    weight_attribute: int = WEIGHT_ATTRIBUTE
    url_key_attribute: int = URL_KEY_ATTRIBUTE
    gallery_attribute: int = GALLERY_ATTRIBUTE
    status_attribute: int = STATUS_ATTRIBUTE
    visibility_attribute: int = VISIBILITY_ATTRIBUTE
    page_url_prefix: str = PAGE_URL_PREFIX
    image_url_prefix: str = IMAGE_URL_PREFIX
    with_url_key: bool = False
