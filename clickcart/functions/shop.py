"""The shop's pages, products, referrers and marketing channel rules.

Channel rules label a session by the first matching rule; comparisons are exact, an empty
string is not NULL, and no rule means NULL (or a named fallback).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site pages by role, as the shop's web logs record them.
HOME = "/home"
LANDER_1 = "/lander-1"
LANDER_2 = "/lander-2"
LANDER_3 = "/lander-3"
PRODUCTS = "/products"
PRODUCT_1 = "/the-classic-woolly-yak"
PRODUCT_2 = "/the-moonlit-cuddle-bear"
PRODUCT_3 = "/the-sleepy-koala-duo"
PRODUCT_4 = "/the-pocket-panda-mini"
PRODUCT_PAGES = [PRODUCT_1, PRODUCT_2, PRODUCT_3, PRODUCT_4]
CART = "/cart"
SHIPPING = "/shipping"
BILLING = "/billing"
BILLING_2 = "/billing-2"
THANK_YOU = "/thank-you-for-your-order"

# Every page of the live site; anything else in the logs is a variant or a crawler probe.
KNOWN_PAGES = [
    HOME,
    LANDER_1,
    LANDER_2,
    LANDER_3,
    PRODUCTS,
    PRODUCT_1,
    PRODUCT_2,
    PRODUCT_3,
    PRODUCT_4,
    CART,
    SHIPPING,
    BILLING,
    BILLING_2,
    THANK_YOU,
]

# Referrers of the two search engines; unpaid visits from them are organic search.
SEARCH_REFERRERS = ["https://www.gsearch.example", "https://www.bsearch.example"]

# Urls that only crawlers request.
PROBE_URLS = ["/robots.txt", "/sitemap.xml", "/wp-login.php"]

PRODUCT_IDS = [1, 2, 3, 4]

def _src() -> Column:
    return F.col("utm_source")


def _cmp() -> Column:
    return F.col("utm_campaign")


def _ref() -> Column:
    return F.col("http_referer")


def visit_channel(fallback: str | None = None) -> Column:
    """Channel for visit analyses: organic search, paid social, paid nonbrand, paid brand, direct.

    An unpaid visit from a site other than the search engines matches nothing.
    """
    expr = (
        F.when(_src().isNull() & _ref().isin(SEARCH_REFERRERS), "organic_search")
        .when(_src() == "socialbook", "paid_social")
        .when(_cmp() == "nonbrand", "paid_nonbrand")
        .when(_cmp() == "brand", "paid_brand")
        .when(_src().isNull() & _ref().isNull(), "direct_type_in")
    )
    return expr.otherwise(F.lit(fallback)) if fallback is not None else expr


def order_channel() -> Column:
    """Channel for order counts: nonbrand per search engine, social, brand, direct, organic."""
    return (
        F.when((_src() == "gsearch") & (_cmp() == "nonbrand"), "gsearch_nonbrand")
        .when((_src() == "bsearch") & (_cmp() == "nonbrand"), "bsearch_nonbrand")
        .when(_src() == "socialbook", "paid_social")
        .when(_cmp() == "brand", "paid_brand")
        .when(_src().isNull() & _ref().isNull(), "direct_type_in")
        .when(_src().isNull(), "organic_search")
    )


def conversion_channel() -> Column:
    """Channel for conversion rates: nonbrand per engine, brand of any source, direct, organic."""
    return (
        F.when((_src() == "gsearch") & (_cmp() == "nonbrand"), "gsearch_nonbrand")
        .when((_src() == "bsearch") & (_cmp() == "nonbrand"), "bsearch_nonbrand")
        .when(_cmp() == "brand", "brand")
        .when(_src().isNull() & _ref().isNull(), "direct_type_in")
        .when(_src().isNull(), "organic_search")
    )


CHANNEL_RULES = {
    "visit": visit_channel,
    "order": order_channel,
    "conversion": conversion_channel,
}
