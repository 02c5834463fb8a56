"""Page and site search performance metrics.

Hit order comes from each row's hit array, so these jobs need no sort or window over hits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    inline,
    lit,
    transform,
    when,
)

from footfall.functions.exact import (
    exact_sum,
    micros_to_currency,
    coalesce_zero,
    safe_divide,
)
from footfall.functions.text import normalize_text, page_section, strip_query_string
from footfall.operators.flatten import (
    SESSION_KEY,
    hit_field,
    page_hits,
    page_list,
    merge_session_parts,
    with_successors,
    deduplicate_rows,
)
from footfall.operators.ranking import compute_medians
from footfall.sources.schemas import PAGE_HIT, PURCHASE


def landing_page_performance(rows: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, conversions and revenue by landing page path."""
    landing_page = get(page_list("page_path"), 0).alias("landing")
    is_bounce = (coalesce_zero("bounces") > 0).alias("bounced")
    revenue_micros = aggregate(
        "parts.revenue_micros",
        lit(0).cast("long"),
        lambda acc, x: acc + coalesce_zero(x),
    )
    sessions = merge_session_parts(
        rows, landing_page, is_bounce, "converted", "revenue_micros"
    ).select(
        get(array_compact("parts.landing"), 0).alias("landing"),
        array_min("parts.bounced").alias("bounced"),
        array_max("parts.converted").alias("converted"),
        micros_to_currency(revenue_micros).alias("revenue"),
    )
    session_count = count("*")
    bounce_count = count_if("bounced")
    conversion_count = count_if("converted")
    return (
        sessions.filter(col("landing").isNotNull())
        .groupBy(strip_query_string(col("landing.page_path")).alias("landing_path"))
        .agg(
            session_count.alias("sessions"),
            bounce_count.alias("bounced_sessions"),
            conversion_count.alias("converting_sessions"),
            safe_divide(bounce_count, session_count).alias("bounce_rate"),
            safe_divide(conversion_count, session_count).alias("conversion_rate"),
            exact_sum("revenue").cast("double").alias("revenue"),
        )
    )


def page_engagement(rows: DataFrame) -> DataFrame:
    """Compute pageviews, visitors, exits, and mean and exact median time on page per path."""
    pages = transform(
        page_list("page_path", "hit_time"), lambda hit: hit.dropFields("hit_type")
    )
    elapsed_ms = col("next.hit_time") - col("item.hit_time")
    pageviews = (
        deduplicate_rows(rows, pages.alias("pages"))
        .select("user_id", inline(with_successors("pages")))
        .select(
            "user_id",
            col("item.page_path").alias("page_id"),
            col("next").isNull().alias("is_last"),
            when(elapsed_ms >= 0, elapsed_ms).alias("millis"),
        )
    )
    totals = pageviews.groupBy("page_id").agg(
        count("*").alias("pageviews"),
        count_distinct("user_id").alias("visitors"),
        count_if("is_last").alias("exits"),
        avg("millis").alias("mean"),
    )
    medians = compute_medians(pageviews, "page_id", "millis").toDF(
        "timed_page", "median"
    )
    return totals.join(
        medians, col("page_id").eqNullSafe(col("timed_page")), "left"
    ).select(
        "page_id",
        page_section(col("page_id")).alias("page_section"),
        "pageviews",
        "visitors",
        "exits",
        safe_divide("exits", "pageviews").alias("exit_rate"),
        (col("mean") / 1000).alias("avg_seconds"),
        (col("median") / 1000).alias("median_seconds"),
    )


def _last_hit_index(field: str, value: str) -> Column:
    """Return the index of the row's last hit where ``field`` equals ``value``, or -1."""
    indices = transform(
        hit_field(field), lambda x, i: when(x == value, i).otherwise(-1)
    )
    return array_max(indices)


def site_search_terms(rows: DataFrame) -> DataFrame:
    """Count searches, search exits and sessions with a subsequent purchase per search term."""
    search_sessions = rows.filter(
        exists(hit_field("search_keyword"), lambda keyword: keyword.isNotNull())
    )
    with_last_hits = search_sessions.withColumns(
        {
            "last_page": _last_hit_index("hit_type", PAGE_HIT),
            "last_purchase": _last_hit_index("action_type", PURCHASE),
        }
    )
    hits = page_hits(with_last_hits, "search_keyword").withColumn(
        "term", normalize_text("search_keyword")
    )
    searches = deduplicate_rows(
        hits.filter(col("term").isNotNull()),
        "term",
        (col("hit_index") == col("last_page")).alias("exits"),
        (col("hit_index") < col("last_purchase")).alias("converts"),
    )
    return (
        searches.groupBy("term", *SESSION_KEY)
        .agg(
            count("*").alias("searches"),
            count_if("exits").alias("exits"),
            bool_or("converts").alias("converts"),
        )
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("sessions"),
            F.sum("exits").alias("exit_searches"),
            count_if("converts").alias("converting_sessions"),
        )
        .withColumn("conversion_rate", safe_divide("converting_sessions", "sessions"))
    )
