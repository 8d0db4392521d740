"""Column expressions: text cleanup, lenient parsing and exact money measures.

All of them are built from Spark's own functions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from ordermart.functions.text import (
    MISSING_TOKENS, blank_to_null, clean_text, header_name, strip_unicode_space,
)
from ordermart.functions.parsing import (
    is_whole_number, parse_date, parse_plain_decimal, parse_whole_number,
)
from ordermart.functions.dates import utc_date
from ordermart.functions.money import (
    discount_bucket, discount_bucket_rank, exact_ratio, money_sum, DISCOUNT_BUCKETS,
)

__all__ = [
    "MISSING_TOKENS", "blank_to_null", "clean_text", "header_name", "strip_unicode_space",
    "is_whole_number", "parse_date", "parse_plain_decimal", "parse_whole_number",
    "discount_bucket", "discount_bucket_rank", "exact_ratio", "money_sum", "DISCOUNT_BUCKETS", "utc_date",
]
