"""Purchase funnel and conversion path analysis. All operators take ``session_events``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
    try_divide,
    when,
)

from tidewatch.functions.millis import DAY_MS, EVENT_ORDER, SECOND_MS, floor_to
from tidewatch.functions.scoring import is_event_type
from tidewatch.functions.values import coalesce_empty, coalesce_zero
from tidewatch.operators.lookups import look_up
from tidewatch.operators.sessions import SESSION, path_steps, session_steps
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.storage import materialize

_STEPS_PER_PLAN = 10


def compute_funnel_dropoff(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sessions reaching each funnel stage (view, cart, purchase) by day, country and device."""
    sort_key = struct(*EVENT_ORDER)
    is_cart_after_view = is_event_type("ADD_TO_CART") & col("after_view")
    sessions = (
        session_steps(events, rules=rules)
        .groupBy(*SESSION)
        .agg(
            F.min(struct(*EVENT_ORDER, "country", "device")).alias("first"),
            F.max(is_event_type("PAGE_VIEW")).alias("has_view"),
            F.min(when(is_cart_after_view, sort_key)).alias("first_cart"),
            F.max(when(is_event_type("PURCHASE"), sort_key)).alias("last_purchase"),
        )
    )
    funnel = sessions.groupBy(
        floor_to("start_ms", DAY_MS).alias("day_start_ms"),
        coalesce_empty("first.country").alias("country"),
        coalesce_empty("first.device").alias("device"),
    ).agg(
        F.count("*").alias("sessions"),
        count_if("has_view").alias("viewed"),
        F.count("first_cart").alias("carted"),
        count_if(col("first_cart") < col("last_purchase")).alias("purchased"),
    )
    return funnel.withColumn("conversion_rate", try_divide("purchased", "viewed"))


def find_top_conversion_paths(
    events: DataFrame, top_n: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the most common paths to a session's first purchase, collapsing consecutive repeats."""
    is_on_path = ~col("after_purchase") & (
        col("before_purchase") | is_event_type("PURCHASE")
    )
    is_type_change = ~col("event_type").eqNullSafe(col("previous_event_type"))
    # Filter to the steps in the path first to avoid collecting very long crawler sessions in full.
    steps = session_steps(events, "event_type", look_ahead=True, rules=rules).filter(
        is_on_path & is_type_change
    )
    journeys = materialize(
        steps.groupBy(*SESSION)
        .agg(path_steps(), F.max("event_ms").alias("purchase_ms"))
        .groupBy(array_join("steps.event_type", ">").alias("journey"))
        .agg(
            F.count("*").alias("sessions"),
            (avg(col("purchase_ms") - col("start_ms")) / SECOND_MS).alias(
                "mean_seconds"
            ),
        )
    )
    total_sessions = journeys.select(F.sum("sessions")).scalar()
    sort_key = struct(
        (-col("sessions")).alias("rarity"), "journey", "sessions", "mean_seconds"
    )
    return (
        journeys.orderBy(desc("sessions"), "journey")
        .limit(top_n)
        .select(posexplode(sort_array(collect_list(sort_key))).alias("index", "top"))
        .select(
            (col("index") + 1).alias("rank_no"),
            "top.journey",
            "top.sessions",
            (col("top.sessions") / total_sessions).alias("session_share"),
            "top.mean_seconds",
        )
    )


def compute_page_purchase_probability(
    events: DataFrame, horizon: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each page's purchase probability in the next step and within ``horizon`` steps.

    Sessions are modelled as a Markov chain over pages. Each additional step of the horizon joins
    the chain's transitions with the probabilities from the previous iteration.
    """
    counts = materialize(_count_page_transitions(events, rules))
    weight = col("moves")
    next_path = col("next_path")
    prob = col("purchase_chance")
    pages = counts.filter(next_path.isNull()).select(
        "page_path", weight, (col("purchases") / weight).alias("direct_chance")
    )
    transitions = counts.filter(next_path.isNotNull()).select(
        "page_path", next_path, weight
    )

    def extend_horizon(page_probs: DataFrame) -> DataFrame:
        targets = page_probs.filter(prob > 0).select(
            col("page_path").alias("next_path"), prob
        )
        contributions = look_up(transitions, targets, ["next_path"]).select(
            "page_path", (weight * prob).alias("gain")
        )
        direct = F.max("direct_chance")
        indirect = coalesce_zero(F.sum("gain")) / F.max(weight)
        return (
            pages.unionByName(contributions, allowMissingColumns=True)
            .groupBy("page_path")
            .agg(
                F.max(weight).alias("moves"),
                direct.alias("direct_chance"),
                (direct + indirect).alias("purchase_chance"),
            )
        )

    page_probs = pages.withColumn("purchase_chance", col("direct_chance"))
    for step in range(1, horizon):
        page_probs = extend_horizon(
            page_probs if step % _STEPS_PER_PLAN else materialize(page_probs)
        )
    return page_probs


def _count_page_transitions(events: DataFrame, rules: Rules) -> DataFrame:
    """Count transitions from each page to ``next_path``.

    Rows with a null ``next_path`` hold the page's total transitions and purchases.
    """
    visits = events.withColumn(
        "page_path", substring_index(coalesce_empty("page"), "?", 1)
    )
    steps = session_steps(visits, "page_path", rules=rules).filter(
        ~col("after_purchase")
    )
    is_purchase = is_event_type("PURCHASE")
    path = col("page_path")
    prev_path = col("previous_page_path")

    def build_entry(
        page: Column, next_page: Column | None, count: int, purchases: int
    ) -> Column:
        return struct(
            page.alias("page_path"),
            lit(next_page).cast("string").alias("next_path"),
            lit(count).alias("moves"),
            lit(purchases).alias("purchases"),
        )

    # A purchase is attributed to the previous page. Any other event adds one to its own page's
    # outgoing total and records the transition from the previous page.
    entries = when(
        is_purchase, array(build_entry(prev_path, None, count=0, purchases=1))
    ).otherwise(
        array(
            build_entry(path, None, count=1, purchases=0),
            build_entry(prev_path, path, count=1, purchases=0),
        )
    )
    return (
        steps.select(inline(entries))
        .filter(col("page_path").isNotNull())
        .groupBy("page_path", "next_path")
        .agg(F.sum("moves").alias("moves"), F.sum("purchases").alias("purchases"))
    )
