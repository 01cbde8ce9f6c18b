"""Sets of three and more products that are often bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.sources.store import work_dir


def frequent_product_sets(items: DataFrame, one_in: int = 1000, least_size: int = 3) -> DataFrame:
    """Every set of at least ``least_size`` products that one in ``one_in`` baskets or more hold.

    ``items`` has a row for each ``product`` (text) of a ``basket``; repeated rows don't matter,
    and rows without a basket or a product are left out. ``lift`` is how many times as often the
    set occurs as it would if products were bought independently. Sets are grown as branches of
    a prefix tree that is spread over the cluster, so no basket is expanded into its subsets.

    Columns: ``products`` (ascending), ``baskets``, ``support`` and ``lift``.
    """
    known = items.where("basket IS NOT NULL AND product IS NOT NULL")
    baskets = known.groupBy("basket").agg(F.collect_set("product").alias("products")).select("products").persist()
    total = baskets.count()
    # A little below the bound, so that rounding loses no set; the exact bound follows.
    model = FPGrowth(itemsCol="products", minSupport=(1 - 1e-9) / one_in).fit(baskets)
    found = model.freqItemsets.where(F.col("freq") * one_in >= total).select(F.sort_array("items").alias("products"), "freq")
    # Stored, so that one search gives both single products and sets, and while the baskets are kept.
    work_dir(items.sparkSession)  # names a folder for it if the session has none
    frequent = found.checkpoint()
    baskets.unpersist()
    single = frequent.where(F.size("products") == 1).select(F.col("products")[0].alias("product"), (F.col("freq") / total).alias("share"))
    sets = frequent.where(F.size("products") >= least_size)
    expected = sets.select("products", "freq", F.explode("products").alias("product")).join(single, "product").groupBy("products", "freq").agg(
        F.product("share").alias("expected")
    )
    support = F.col("freq") / F.lit(total)
    return expected.select("products", F.col("freq").alias("baskets"), support.alias("support"), (support / F.col("expected")).alias("lift"))
