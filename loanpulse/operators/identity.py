"""Identity linking: connected components of customers sharing an email or phone.

Customers and their normalised identifiers form a bipartite graph. All
customers of one identifier are linked to the least customer id among them (a
partially aggregated grouping, so an identifier shared by a very large number
of customers is combined before the shuffle), which keeps the number of links
at the number of shared identifiers; see :mod:`loanpulse.operators.components`
for how the links become groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpulse.functions import normal_email, normal_phone
from loanpulse.operators.components import connected_components


def identity_links(customers: DataFrame) -> DataFrame:
    """``(customer_id, ident)`` pairs for non-null normalised emails and phones."""
    idents = F.array(
        F.when(normal_email("email").isNotNull(), F.concat(F.lit("e:"), normal_email("email"))),
        F.when(normal_phone("phone").isNotNull(), F.concat(F.lit("p:"), normal_phone("phone"))),
    )
    return (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.explode(idents).alias("ident"))
        .where(F.col("ident").isNotNull())
        .distinct()
    )


def customer_identity_components(customers: DataFrame) -> DataFrame:
    """Customers in identity groups of two or more: group_id (least id) and group_size."""
    links = identity_links(customers)
    least = links.groupBy("ident").agg(F.min("customer_id").alias("least_id"))
    comps = connected_components(links.join(least, "ident").distinct(), "customer_id", "least_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    return comps.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    )
