"""Key columns and column groups shared across modules."""

STORE_WEEK_KEYS = ["store", "week_end"]
DEPT_SERIES_KEYS = ["store", "dept"]
RUN_MODEL_KEYS = ["run_id", "model_name"]

MARKDOWN_COLUMNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
ECONOMIC_INDEX_COLUMNS = ["cpi", "unemployment"]
MACRO_COLUMNS = ["temperature", "fuel_price", *ECONOMIC_INDEX_COLUMNS]
CONDITION_COLUMNS = [
    "temperature",
    "fuel_price",
    *MARKDOWN_COLUMNS,
    *ECONOMIC_INDEX_COLUMNS,
]
