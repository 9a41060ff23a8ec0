"""Column expressions used across the curation; all run inside the JVM."""

from curato.functions.text import normalize_text, transliterate_udf, strip_marks
from curato.functions.numeric import lenient_int, rating_text, is_decimal_numeral
from curato.functions.paths import path_folder, path_app, path_segment
from curato.functions.kvreport import parse_kv_entries, parse_kv_report

__all__ = [
    "normalize_text", "transliterate_udf", "strip_marks",
    "lenient_int", "rating_text", "is_decimal_numeral",
    
    "path_folder", "path_app", "path_segment",
    "parse_kv_entries", "parse_kv_report",
]
