"""Connected clusters of things that share something: products in baskets, or accounts with equal details.

Things are linked through what they share (a bipartite graph), so no pairs are
materialised.  Labels start as the own id and shrink by min-propagation through
the shared values, with pointer jumping (a thing adopts the label of its label)
so that long chains collapse in logarithmically many rounds.  Each round is
checkpointed, keeping the plan and lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.operators.product_features import basket_products
from loyaltylens.session import ensure_checkpoint_dir


def smallest_linked(shared: DataFrame, node: str, hub: str) -> DataFrame:
    """Per ``node`` of the distinct rows (node, hub): the smallest node reachable over common hubs, as ``label``."""
    ensure_checkpoint_dir(shared.sparkSession)
    links = shared.select(node, hub).checkpoint()
    labels = links.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        hub_min = links.join(labels, node).groupBy(hub).agg(F.min("label").alias("_m"))
        reached = links.join(hub_min, hub).groupBy(node).agg(F.min("_m").alias("_m"))
        step = labels.join(reached, node, "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")
        )
        hop = step.select(F.col(node).alias("_via"), F.col("label").alias("_hop"))
        jumped = step.join(hop, step["label"] == hop["_via"], "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), node)
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def co_purchase_components(txns: DataFrame) -> DataFrame:
    """Per product on a basket: the smallest product id reachable through shared baskets, and the cluster size."""
    labels = smallest_linked(basket_products(txns), "product_id", "basket_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "product_id", F.col("label").alias("component_id"), F.col("component_size").cast("long")
    )


def member_account_groups(members: DataFrame) -> DataFrame:
    """Per account: the smallest member id among the accounts of the same person, and how many there are.

    Accounts belong together if first and last name agree and so does the e-mail, phone, birthday or postcode, also over
    others in between.  Case and outer spaces of names and e-mails don't matter, nor do signs in phone numbers; missing
    and empty values agree with nothing.  Only details that several accounts share enter the graph.
    """

    def plain(column: str):
        return F.lower(F.trim(column))

    details = {
        "email": plain("email"),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
        "date_of_birth": F.col("date_of_birth").cast("string"),
        "postcode": F.col("postcode"),
    }
    one_each = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in details.items())))
    named = members.select("member_id", plain("first_name").alias("first"), plain("last_name").alias("last"), one_each.alias("detail"))
    given = named.where((F.col("first") != "") & (F.col("last") != "") & (F.col("detail.value") != ""))
    held = given.select("member_id", F.struct("first", "last", "detail").alias("identity"))
    common = held.groupBy("identity").agg(F.count("*").alias("holders")).where("holders > 1")
    people = smallest_linked(held.join(common, "identity"), "member_id", "identity")
    sizes = people.groupBy("label").agg(F.count("*").alias("accounts"))
    return members.select("member_id").join(people.join(sizes, "label"), "member_id", "left").select(
        "member_id", F.coalesce("label", "member_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts")
    )
