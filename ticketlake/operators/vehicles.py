"""Vehicle-level ticket analytics: repeat visits, issue lift and association rules."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import timestamp_literal, to_naive_utc, week_start
from ticketlake.functions.numbers import count_where
from ticketlake.operators import labels
from ticketlake.operators.grouping import join_lookup, explode_cases, global_aggregate
from ticketlake.operators.timeline import Timeline, apply_per_key
from ticketlake.session import materialise


def repeat_repairs(
    tickets: DataFrame,
    now: datetime | None = None,
    grace_period: timedelta = timedelta(hours=24),
    follow_up: timedelta = timedelta(days=30),
) -> DataFrame:
    """Compute the first-time-fix rate per dealer and category.

    A visit has a comeback if the vehicle returns with the same category after ``grace_period`` and
    within ``follow_up``. Only visits whose follow-up window has ended by ``now`` are counted. To
    avoid a self-join, each visit emits a marker event at the end of its grace period, and a single
    backward pass over the vehicle's timeline finds the next visit for every marker.
    """
    issue_keys = ["vin_last6", "category"]
    created_at = F.col("created_at")
    is_marker = F.col("is_marker")

    def find_next_visits(df: DataFrame, timeline: Timeline) -> DataFrame:
        events = df.distinct().select(
            "*",
            explode_cases(
                [
                    {"moment": created_at, "is_marker": F.lit(False)},
                    {
                        "moment": created_at + F.lit(grace_period),
                        "is_marker": F.lit(True),
                    },
                ]
            ),
        )
        with_next_visit = timeline.backwards().running_min(
            events, "next_visit", F.when(~is_marker, created_at)
        )
        return with_next_visit.filter(is_marker)

    visits = tickets.filter(lifecycle.all_not_null(*issue_keys, "created_at")).select(
        *issue_keys, "created_at", "dealer_id"
    )
    comeback_count = count_where(F.col("next_visit") <= created_at + F.lit(follow_up))
    return (
        apply_per_key(
            visits, issue_keys, ["moment", "is_marker", "dealer_id"], find_next_visits
        )
        .filter(created_at <= timestamp_literal(to_naive_utc(now) - follow_up))
        .groupBy("dealer_id", "category")
        .agg(
            F.count("*").alias("visits"),
            comeback_count.alias("comebacks"),
            (1 - comeback_count / F.count("*")).alias("fix_rate"),
        )
    )


def return_cohorts(tickets: DataFrame) -> DataFrame:
    """Compute the share of each weekly vehicle cohort that has a ticket N weeks later.

    A vehicle's cohort is the week of its first ticket. Rows are first deduplicated by vehicle and
    week, so each window partition is bounded by the number of calendar weeks.
    """
    cohort_week = F.min("week").over(Window.partitionBy("vin_last6"))
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_size = F.max("vehicles").over(Window.partitionBy("cohort_week"))
    return (
        tickets.filter(lifecycle.all_not_null("vin_last6", "created_at"))
        .select("vin_last6", week_start("created_at").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("vehicles"))
        .withColumn("cohort_share", F.col("vehicles") / cohort_size)
    )


def find_identity_conflicts(tickets: DataFrame, field_values: DataFrame) -> DataFrame:
    """Return vehicle ids that map to multiple models, with the most frequent model for each.

    The last six characters of a VIN are not unique. Conflicting ids are either shared by different
    vehicles or mistyped, and they distort every per-vehicle analysis. Misspelt series are repaired
    first, so spelling variants of the same model are not reported as conflicts.
    """
    top_model = F.max(F.struct("count", "model_series", "model_year"))
    return (
        labels.repair_labels(tickets, field_values, ["model_series"])
        .filter(lifecycle.all_not_null("vin_last6", "model_series"))
        .groupBy("vin_last6", "model_series", "model_year")
        .count()
        .groupBy("vin_last6")
        .agg(
            F.count("*").alias("models"),
            F.sum("count").alias("tickets"),
            top_model["model_series"].alias("usual_series"),
            top_model["model_year"].alias("usual_year"),
            (top_model["count"] / F.sum("count")).alias("usual_share"),
        )
        .filter(F.col("models") > 1)
    )


def issue_lift(tickets: DataFrame) -> DataFrame:
    """Compute each category's share of a model's tickets and its lift over the overall share."""
    valid_tickets = tickets.filter(lifecycle.all_not_null("model_series", "category"))
    counts = materialise(
        valid_tickets.groupBy("model_series", "model_year", "category").agg(
            F.count("*").alias("tickets"),
            F.count_distinct("vin_last6").alias("vehicles"),
        )
    )
    total_tickets = F.sum("tickets")
    model_keys = ["model_series", "model_year"]
    model_totals = materialise(
        counts.groupBy(*model_keys).agg(total_tickets.alias("of_model"))
    )
    category_totals = counts.groupBy("category").agg(total_tickets.alias("of_category"))
    share = F.col("tickets") / F.col("of_model")
    lift = share / (F.col("of_category") / global_aggregate(counts, total_tickets))
    with_totals = join_lookup(counts, model_totals, model_keys).join(
        category_totals, "category"
    )
    return with_totals.select(*counts.columns, share.alias("share"), lift.alias("lift"))


def mine_association_rules(
    tickets: DataFrame, min_vehicles: int = 3, support_denominator: int = 1000
) -> DataFrame:
    """Mine association rules between a vehicle's categories, with one or two antecedents.

    A rule must hold for at least ``min_vehicles`` vehicles and have a support of at least
    ``1 / support_denominator``. Following Apriori, infrequent categories are pruned before pairs
    are generated and only frequent pairs are extended to triples. Vehicles with the same
    categories are aggregated into one weighted basket.
    """
    issues = tickets.filter(lifecycle.all_not_null("vin_last6", "category"))
    vehicle_categories = materialise(issues.select("vin_last6", "category").distinct())
    fleet_size = vehicle_categories.select("vin_last6").distinct().count()
    is_frequent = F.col("vehicles") >= max(
        min_vehicles, -(-fleet_size // support_denominator)
    )

    def find_frequent_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
        support_counts = itemsets.groupBy(*item_cols).agg(
            F.sum("vehicles").alias("vehicles")
        )
        return materialise(support_counts.filter(is_frequent))

    def extend_itemsets(
        itemsets: DataFrame, last_item_col: str, new_item_col: str
    ) -> DataFrame:
        candidate_items = F.filter(
            "basket", lambda category: category > F.col(last_item_col)
        )
        return itemsets.withColumn(new_item_col, F.explode(candidate_items))

    singletons = find_frequent_itemsets(
        vehicle_categories.withColumn("vehicles", F.lit(1)), "category"
    )
    baskets = materialise(
        vehicle_categories.join(singletons, "category", "left_semi")
        .groupBy("vin_last6")
        .agg(F.sort_array(F.collect_list("category")).alias("basket"))
        .filter(F.size("basket") > 1)
        .groupBy("basket")
        .agg(F.count("*").alias("vehicles"))
    )
    candidate_pairs = extend_itemsets(
        baskets.withColumn("a", F.explode("basket")), "a", "b"
    )
    pairs = find_frequent_itemsets(candidate_pairs, "a", "b")
    triples = (
        extend_itemsets(candidate_pairs.join(pairs, ["a", "b"], "left_semi"), "b", "c")
        .groupBy("a", "b", "c")
        .agg(F.sum("vehicles").alias("vehicles"))
        .filter(is_frequent)
    )

    def to_support_lookup(
        itemsets: DataFrame, support_col: str, *item_cols: str
    ) -> DataFrame:
        return itemsets.toDF(*item_cols, support_col)

    pair_rules = pairs.select(
        explode_cases([_rule_columns("a", None, "b"), _rule_columns("b", None, "a")])
    ).join(to_support_lookup(singletons, "leading", "first_category"), "first_category")
    triple_rules = triples.select(
        explode_cases(
            [
                _rule_columns("a", "b", "c"),
                _rule_columns("a", "c", "b"),
                _rule_columns("b", "c", "a"),
            ]
        )
    ).join(
        to_support_lookup(pairs, "leading", "first_category", "second_category"),
        ["first_category", "second_category"],
    )
    confidence = F.col("vehicles") / F.col("leading")
    return (
        pair_rules.unionByName(triple_rules)
        .join(
            to_support_lookup(singletons, "implied", "implied_category"),
            "implied_category",
        )
        .select(
            "first_category",
            "second_category",
            "implied_category",
            "vehicles",
            confidence.alias("confidence"),
            (confidence * fleet_size / F.col("implied")).alias("lift"),
        )
    )


def _rule_columns(
    first_col: str, second_col: str | None, implied_col: str
) -> dict[str, Column]:
    return {
        "first_category": F.col(first_col),
        "second_category": (
            F.col(second_col) if second_col else F.lit(None).cast("string")
        ),
        "implied_category": F.col(implied_col),
        "vehicles": F.col("vehicles"),
    }
