"""Column expressions: JVM-side, applied to whole tables."""

from canvass.functions.keys import normalize_key
from canvass.functions.numbers import (
    display_value,
    parse_count,
    percent,
    percent_text,
    share_label,
    thousands,
)
from canvass.functions.names import NAME_RULES, apply_name_rules, site_type, title_case
from canvass.functions.times import (
    archive_time,
    file_name,
    parse_wallclock,
    run_stamp,
    updated_label,
)
from canvass.functions.classes import TURNOUT_CLASSES, turnout_class, class_colour

__all__ = [
    "normalize_key", "percent", "percent_text", "share_label", "thousands", "display_value",
    "parse_count", "NAME_RULES", "apply_name_rules", "site_type", "title_case", "archive_time",
    "file_name", "parse_wallclock", "run_stamp", "updated_label", "TURNOUT_CLASSES",
    "turnout_class", "class_colour",
]
