"""Building blocks of the reference SQL that states, for DuckDB, what the jobs return.

The SQL is written independently of the Spark code and is used by the test
suite as a second implementation: both run over the same raw tables, which
DuckDB sees as views named after the tables. Exact rounding is done with
HUGEINT arithmetic so it does not depend on DuckDB's floating-point AVG.
"""

from __future__ import annotations

# A plain decimal number, a whole number and an ISO date, as text patterns.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TEXT_ORDER = (
    "company, campaign_type, target_audience, duration, channel_used, conversion_rate, "
    "acquisition_cost, roi, location, language, clicks, impressions, engagement_score, "
    "customer_segment, campaign_date"
)
TEXT_ORDER_NULLS_LAST = ", ".join(f"{c} ASC NULLS LAST" for c in TEXT_ORDER.split(", "))


def decimal_sql(text: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_matches({text}, '{DECIMAL_PATTERN}') THEN TRY_CAST(trim({text}) AS DECIMAL({p},{s})) END"


def cost_sql(text: str = "acquisition_cost") -> str:
    return decimal_sql(f"replace(replace({text}, '$', ''), ',', '')", 12, 2)


def integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{INTEGER_PATTERN}') THEN TRY_CAST(trim({text}) AS INTEGER) END"


def date_sql(text: str = "campaign_date") -> str:
    return f"CASE WHEN regexp_matches({text}, '{ISO_DATE_PATTERN}') THEN TRY_CAST({text} AS DATE) END"


def typed_columns_sql() -> str:
    return f"""campaign_id, company, campaign_type, target_audience, duration, channel_used,
    {decimal_sql('conversion_rate', 6, 4)} AS conversion_rate,
    {cost_sql()} AS acquisition_cost,
    {decimal_sql('roi', 8, 4)} AS roi,
    location, language,
    {integer_sql('clicks')} AS clicks,
    {integer_sql('impressions')} AS impressions,
    {integer_sql('engagement_score')} AS engagement_score,
    customer_segment,
    {date_sql()} AS campaign_date"""


# The clean campaign table: the smallest raw row per id, typed, with id, cost and ROI present.
CLEAN_CAMPAIGNS_SQL = f"""
SELECT * FROM (
  SELECT {typed_columns_sql()}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY {TEXT_ORDER_NULLS_LAST}) AS rn
    FROM campaign_staging WHERE campaign_id IS NOT NULL
  ) WHERE rn = 1
) WHERE acquisition_cost IS NOT NULL AND roi IS NOT NULL
"""


def with_clean(body: str) -> str:
    """Prefix `body` with the clean table as the CTE `clean`."""
    return f"WITH clean AS ({CLEAN_CAMPAIGNS_SQL})\n{body}"


def round_ratio_sql(num: str, den: str, places: int = 2) -> str:
    """num / den rounded half away from zero to `places`, exact for integral num and den."""
    unit = "0." + "0" * (places - 1) + "1" if places > 0 else "1"
    n = f"(({num})::HUGEINT * {10 ** places})"
    d = f"(({den})::HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({sign} * {q} AS DECIMAL(38,0)) * {unit} END)"


def mean_sql(col: str, scale: int, factor: int = 1, places: int = 2) -> str:
    return round_ratio_sql(f"sum({col}) * {10 ** scale} * {factor}", f"count({col}) * {10 ** scale}", places)


def mean_key_sql(col: str, scale: int) -> str:
    """A key that orders groups by their exact mean: trunc(mean x 10^20) as HUGEINT."""
    return f"(((sum({col}) * {10 ** scale})::HUGEINT * 100000000000000000000::HUGEINT) // (count({col}) * {10 ** scale}))"


AVG_ROI = f"CAST({mean_sql('roi', 4)} AS DECIMAL(12,2))"
ROI_MEAN_KEY = mean_key_sql("roi", 4)
AVG_CONVERSION_PCT = f"CAST({mean_sql('conversion_rate', 4, factor=100)} AS DECIMAL(12,2))"
AVG_ENGAGEMENT = f"CAST({mean_sql('engagement_score', 0)} AS DECIMAL(12,2))"
OVERALL_CTR = f"CAST({round_ratio_sql('sum(clicks) * 100', 'sum(impressions)')} AS DECIMAL(16,2))"
TOTAL_COST = "CAST(sum(acquisition_cost) AS DECIMAL(22,2))"


def share_sql(part: str, whole: str) -> str:
    """100 x part / whole to 2 places as DECIMAL(7,2)."""
    return f"CAST({round_ratio_sql(f'{part} * 100', whole)} AS DECIMAL(7,2))"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ as a plain UTC timestamp."""
    return f"timezone('UTC', {ts})"
MONTH = "strftime(campaign_date, '%Y-%m')"


CLEAN_COLUMN_TYPES = [
    ("campaign_id", "bigint"),
    ("company", "string"),
    ("campaign_type", "string"),
    ("target_audience", "string"),
    ("duration", "string"),
    ("channel_used", "string"),
    ("conversion_rate", "decimal(6,4)"),
    ("acquisition_cost", "decimal(12,2)"),
    ("roi", "decimal(8,4)"),
    ("location", "string"),
    ("language", "string"),
    ("clicks", "int"),
    ("impressions", "int"),
    ("engagement_score", "int"),
    ("customer_segment", "string"),
    ("campaign_date", "date"),
]
DURATION_DAYS = (
    "CASE WHEN regexp_matches(split_part(duration, ' ', 1), '^[+]?[0-9]+$') "
    "THEN TRY_CAST(split_part(duration, ' ', 1) AS INTEGER) END"
)


def dimension_sql(column: str, key: str, name: str) -> str:
    return (
        f"SELECT (row_number() OVER (ORDER BY {name} ASC NULLS LAST))::INTEGER AS {key}, {name} "
        f"FROM (SELECT DISTINCT {column} AS {name} FROM clean)"
    )


STAR_SQL = f"""
dim_company AS ({dimension_sql('company', 'company_id', 'company_name')}),
dim_channel AS ({dimension_sql('channel_used', 'channel_id', 'channel_name')}),
dim_campaign_type AS ({dimension_sql('campaign_type', 'campaign_type_id', 'campaign_type_name')}),
dim_location AS ({dimension_sql('location', 'location_id', 'location_name')}),
dim_date AS (
  SELECT DISTINCT campaign_date AS date_id, year(campaign_date)::INTEGER AS year_num,
         month(campaign_date)::INTEGER AS month_num, monthname(campaign_date) AS month_name,
         day(campaign_date)::INTEGER AS day_num, dayname(campaign_date) AS weekday_name
  FROM clean WHERE campaign_date IS NOT NULL)
"""


def with_star(body: str) -> str:
    """Prefix `body` with the clean table and the dimensions as CTEs."""
    return f"WITH clean AS ({CLEAN_CAMPAIGNS_SQL}),\n{STAR_SQL}\n{body}"
