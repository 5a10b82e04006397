"""Group accounts that share a card or email, either directly or transitively."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brewline.functions.identity import normalize_card_number, normalize_email
from brewline.operators.joins import lookup
from brewline.workspace import materialize, scratch_folder


def find_linked_accounts(orders: DataFrame) -> DataFrame:
    """Return each account with the minimum account ID and the size of its linked group.

    Accounts that share a card or email are linked to the minimum account ID rather than pairwise,
    so a card used by a million accounts produces only a million edges.
    """
    email = normalize_email()
    # Emails contain '@' and card numbers do not, so the two token types cannot collide.
    tokens = F.array(normalize_card_number(), F.when(email.contains("@"), email))
    identifiers = orders.filter(F.col("account").isNotNull()).select(
        "account", "ccnum", "email"
    )
    account_tokens = identifiers.distinct().select(
        "account", F.explode(tokens).alias("token")
    )
    # Cards and emails are only written to a scratch folder, which is deleted right after linking.
    with scratch_folder(orders.sparkSession, "linking") as scratch_dir:
        account_tokens = materialize(account_tokens, "uses", scratch_dir)
        token_hubs = (
            account_tokens.dropna()
            .groupBy("token")
            .agg(F.min("account").alias("hub"), F.max("account").alias("other"))
            .filter(F.col("hub") != F.col("other"))
        )
        links = lookup(
            account_tokens.dropna(),
            token_hubs.drop("other"),
            "token",
            within=scratch_dir,
        )
        components = connected_components(links.select("account", "hub"))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_account"), F.count("*").alias("group_size")
    )
    account_groups = lookup(components, groups, "component").withColumnRenamed(
        "node", "account"
    )
    return (
        identifiers.select("account")
        .distinct()
        .join(account_groups, "account", "left")
        .select(
            "account",
            F.coalesce("group_account", "account").alias("group_account"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node in a two-column edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its
    lowest-hash neighbour until no edges remain. Each iteration removes a constant fraction of the
    nodes, even on a long chain, so the work shrinks geometrically.
    """
    with scratch_folder(links.sparkSession, "components") as scratch_dir:
        mappings = []
        for level in count():
            observation = Observation()
            edges = _symmetrize_edges(links).observe(
                observation, F.count("*").alias("edges")
            )
            edges = materialize(edges, f"edges-{level}", scratch_dir)
            if mappings and not observation.get["edges"]:
                break
            mapping = materialize(
                _min_rank_neighbours(edges, level), f"merges-{level}", scratch_dir
            )
            mappings.append(mapping)
            canonical_edges = edges.filter(F.col("node") < F.col("neighbour"))
            links = (
                canonical_edges.join(mapping, "node")
                .join(mapping.toDF("neighbour", "other"), "neighbour")
                .select("component", "other")
            )
        components = mappings.pop()
        for prev_mapping in reversed(mappings):
            final_mapping = components.toDF("component", "final")
            components = prev_mapping.join(final_mapping, "component", "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(components, "components")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    edges = links.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges.selectExpr(
        "stack(2, one, other, other, one) AS (node, neighbour)"
    ).distinct()


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "neighbour")
    ]
    return edges.groupBy("node").agg(F.min(F.least(*ranked))["id"].alias("component"))
