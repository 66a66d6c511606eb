"""Graph analytics on clients, cards and terminals, for investigations that span multiple cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, count_if, expr, lit, when

from fraudmart.operators.graphs import connected_components, personalised_pagerank
from fraudmart.operators.joins import flag_members, lookup_join
from fraudmart.rules.corrected import find_transactions_after_bursts
from fraudmart.rules.policy import DEFAULT_THRESHOLDS, RuleThresholds
from fraudmart.rules.timeline import filter_card_events
from fraudmart.session import materialize

# Node ids are prefixed by type so that a card and a terminal with the same id do not collide.
_CARD, _TERMINAL = "c", "t"


def cluster_linked_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Cluster clients transitively linked by shared passports or phones; ``clients`` may contain duplicate ids."""
    valid_clients = clients.where("client_id IS NOT NULL")
    identifiers = valid_clients.unpivot(
        "client_id", ["passport_num", "phone"], "kind", "value"
    ).where("value != ''")
    # Linking each client to the minimum client id per identifier gives the same components as linking all pairs.
    hubs = identifiers.groupBy("kind", "value").agg(
        F.min("client_id").alias("a"), F.max("client_id").alias("last")
    )
    edges = lookup_join(
        identifiers, hubs.where("a != last"), ["kind", "value"], "inner"
    ).selectExpr("a", "client_id AS b")

    blacklisted_clients = lookup_join(
        valid_clients,
        blacklist.select("passport_num").distinct(),
        "passport_num",
        "left_semi",
    )
    members = flag_members(
        connected_components(edges),
        blacklisted_clients,
        {"node": "client_id"},
        "listed",
    )
    members = materialize(members, "members")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        bool_or("listed").alias("blacklisted"),
    )
    return lookup_join(
        members.selectExpr("node AS client_id", "component"), clusters, "component"
    ).drop("component")


def find_rejection_burst_rings(
    transactions: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group cards into rings linked by the terminals where their rejection bursts ended, with each ring's size."""
    members = materialize(
        connected_components(
            _build_card_terminal_edges(
                find_transactions_after_bursts(transactions, thresholds)
            )
        ),
        "members",
    )
    is_card = col("node").startswith(_CARD)
    rings = members.groupBy("component").agg(
        F.min(when(is_card, _strip_node_prefix())).alias("ring_id"),
        count_if(is_card).alias("n_cards"),
        count_if(~is_card).alias("n_terminals"),
    )
    cards = members.where(is_card).select(
        _strip_node_prefix().alias("card_num"), "component"
    )
    return lookup_join(cards, rings, "component").drop("component")


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score the risk of every card and terminal using personalised PageRank seeded from cards with confirmed fraud."""
    seed_nodes = _confirmed(transactions, reviews).select(
        concat(lit(_CARD), "card_num").alias("node")
    )
    scores = personalised_pagerank(
        _build_card_terminal_edges(transactions), seed_nodes, iterations, damping
    )
    node_type = when(col("node").startswith(_CARD), "card").otherwise("terminal")
    return scores.select(
        node_type.alias("node_type"), _strip_node_prefix().alias("node_id"), "score"
    )


def find_points_of_compromise(
    transactions: DataFrame, reviews: DataFrame, min_victims: int = 2
) -> DataFrame:
    """Return terminals used by at least ``min_victims`` cards before each card's first confirmed fraud."""
    events = filter_card_events(transactions)
    victims = (
        _confirmed(events, reviews)
        .groupBy("card_num")
        .agg(F.min("transaction_date").alias("defrauded_at"))
    )
    by_terminal_card = events.where("terminal IS NOT NULL").groupBy(
        "terminal", "card_num"
    )
    first_uses = by_terminal_card.agg(F.min("transaction_date").alias("used_at"))
    return (
        lookup_join(first_uses, victims, "card_num")
        .groupBy("terminal")
        .agg(
            expr("count_if(used_at < defrauded_at) AS victim_cards"),
            count("*").alias("all_cards"),
        )
        .where(col("victim_cards") >= min_victims)
        .withColumn("victim_share", expr("victim_cards / all_cards"))
    )


def _confirmed(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    fraud_ids = reviews.where("is_fraud").select("transaction_id").distinct()
    return lookup_join(transactions, fraud_ids, "transaction_id", "left_semi")


def _build_card_terminal_edges(transactions: DataFrame) -> DataFrame:
    endpoints = concat(lit(_CARD), "card_num").alias("a"), concat(
        lit(_TERMINAL), "terminal"
    ).alias("b")
    return (
        transactions.where("card_num IS NOT NULL AND terminal IS NOT NULL")
        .select(*endpoints)
        .distinct()
    )


def _strip_node_prefix() -> Column:
    return expr("substr(node, 2)")
