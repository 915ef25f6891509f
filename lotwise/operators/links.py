"""Graph operators that resolve renamed tickers to their current symbol and group linked portfolios.

Both need a number of iterations logarithmic in the length of the longest chain, and checkpoint every iteration.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from lotwise.functions.numbers import or_zero
from lotwise.operators.book import normalize_addresses
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize

# Number of links a task contracts at a time, which takes a few tens of megabytes of arrays.
LINKS_PER_CHUNK = 1_000_000


def resolve_ticker_changes(changes: DataFrame) -> DataFrame:
    """Resolve each retired ticker's chain of changes to its `status`, `final_ticker` and `hops`.

    If a ticker has several change notices, the latest is used. Each iteration applies pointer jumping: an open chain
    advances to the target of its current endpoint. If an iteration closes no chain, the remaining ones end in cycles.
    """
    latest_ticker = F.max(struct("effective_date", "new_ticker"))["new_ticker"]
    chains = materialize(
        changes.groupBy("old_ticker")
        .agg(latest_ticker.alias("reached"))
        .withColumns(
            {"hops": lit(1).cast("long"), "is_open": col("reached").isNotNull()}
        )
    )
    previous_open_count = None
    open_count = chains.filter("is_open").count()
    while open_count not in (0, previous_open_count):
        successors = chains.toDF("reached", "next_reached", "next_hops", "next_is_open")
        advanced = (
            chains.filter("is_open")
            .join(successors, "reached", "left")
            .select(
                "old_ticker",
                when(col("next_hops").isNull(), col("reached")).otherwise(
                    col("next_reached")
                ),
                col("hops") + or_zero("next_hops"),
                col("next_is_open").eqNullSafe(True),
            )
        )
        chains = materialize(
            chains.filter("NOT is_open").union(advanced).hint("rebalance")
        )
        previous_open_count = open_count
        open_count = chains.filter("is_open").count()

    is_closed = ~col("is_open")
    status = (
        when(col("is_open"), "cycle")
        .when(col("reached").isNull(), "delisted")
        .otherwise("renamed")
    )
    return chains.select(
        "old_ticker",
        status.alias("status"),
        when(is_closed, col("reached")).alias("final_ticker"),
        when(is_closed, col("hops")).cast("int").alias("hops"),
    )


def add_affected_lot_counts(resolved: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the number of `lots` that still reference each retired ticker."""
    lot_counts = positions.groupBy(col("ticker").alias("old_ticker")).agg(
        F.count("*").alias("lots")
    )
    return resolved.join(lot_counts, "old_ticker", "left").withColumn(
        "lots", or_zero("lots")
    )


def group_linked_portfolios(positions: DataFrame, recipients: DataFrame) -> DataFrame:
    """Group portfolios connected by shared accounts or addresses, and return each one's group ID and group size."""
    accounts = (
        positions.select("portfolio_id", "broker", "account_no").dropna().distinct()
    )
    account_links = _link_to_first_portfolio(accounts, ["broker", "account_no"])
    links = account_links.union(
        _link_to_first_portfolio(normalize_addresses(recipients), ["address"])
    )
    components = connected_components(links)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = join_lookup(components, groups, "component").withColumnRenamed(
        "node", "portfolio_id"
    )
    portfolios = (
        positions.select("portfolio_id")
        .union(recipients.select("portfolio_id"))
        .distinct()
    )
    return portfolios.join(members, "portfolio_id", "left").select(
        "portfolio_id",
        coalesce("group_id", "portfolio_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def connected_components(
    links: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return `node, component` for every node in a `node, neighbour` edge list. A component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is merged into the minimum of
    itself and its neighbours under an ordering that changes every iteration, which shrinks the graph by a constant
    factor. High-degree nodes only go through an aggregation and a many-to-one join. Before each iteration, tasks
    contract their links locally; once at most one chunk of links remains, a local contraction completes the result.
    """
    mappings = []
    for iteration in count():
        links = materialize(
            links.hint("rebalance", "node").mapInArrow(
                _make_link_contractor(links_per_chunk), links.schema
            )
        )
        if links.count() <= links_per_chunk:
            break
        endpoints = array("node", "neighbour")
        candidates = links.select(
            explode(endpoints).alias("end"), endpoints.alias("ends")
        ).withColumn("choice", explode("ends"))
        # Local contraction yields stars centred on their smallest node, so alternate iterations use the natural order.
        sort_key = (
            xxhash64("choice", lit(iteration)) if iteration % 2 else col("choice")
        )
        representatives = materialize(
            candidates.groupBy("end")
            .agg(min_by("choice", sort_key))
            .toDF("node", "component")
        )
        mappings.append(representatives)
        links = (
            links.join(representatives, "node")
            .join(representatives.toDF("neighbour", "other"), "neighbour")
            .filter(col("component") != col("other"))
            .select(
                greatest("component", "other").alias("node"),
                least("component", "other").alias("neighbour"),
            )
            .distinct()
        )

    stars = links.repartition(1).mapInArrow(
        _make_link_contractor(links_per_chunk), links.schema
    )
    members = stars.select(explode(array("node", "neighbour")), "neighbour").toDF(
        "node", "component"
    )
    components = materialize(members.distinct())
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = materialize(
            joined.select("node", coalesce("later", "component").alias("component"))
        )
    return components


def _link_to_first_portfolio(portfolios: DataFrame, join_keys: list[str]) -> DataFrame:
    """Link each portfolio to the lowest portfolio ID with the same `join_keys`, avoiding a link for every pair."""
    first_portfolios = portfolios.groupBy(join_keys).agg(
        F.min("portfolio_id").alias("neighbour"), F.count("*").alias("sharers")
    )
    return (
        join_lookup(portfolios, first_portfolios.filter(col("sharers") > 1), join_keys)
        .filter(col("portfolio_id") != col("neighbour"))
        .select(col("portfolio_id").alias("node"), "neighbour")
    )


def _make_link_contractor(links_per_chunk: int):
    """Return a `mapInArrow` function that contracts each chunk of links into star graphs, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), links_per_chunk):
                chunk.append(batch.slice(start, links_per_chunk))
                row_count += len(chunk[-1])
                if row_count >= links_per_chunk:
                    yield _contract_to_stars(pa.Table.from_batches(chunk))
                    chunk, row_count = [], 0
        if chunk:
            yield _contract_to_stars(pa.Table.from_batches(chunk))

    return contract_partition


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Link every node directly to the smallest node in its connected component within `links`."""
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["neighbour"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "neighbour": nodes[parent[is_non_root]]}
    )
