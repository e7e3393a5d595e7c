"""Times read from text: extract stamps inside the CSVs and archive file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss.SSS', the extract stamp written by the county systems.
_WALLCLOCK = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d\.\d{3})\z"

# Archive names: MMDDYYYY_ then 3-4 clock digits (last two are minutes) then
# am, pm or noon in any case, then '.zip'.
_ARCHIVE = r"^(\d{2})(\d{2})(\d{4})_(\d{1,2})(\d{2})((?i)am|pm|noon)\.zip$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wallclock(col: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss.SSS' as a wall-clock timestamp with no time zone.

    Text of any other form, such as a mangled '27:56.4', gives null, as does
    a date that does not exist.
    """
    c = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _WALLCLOCK, i)

    ok = c.rlike(_WALLCLOCK)
    ts = F.try_make_timestamp_ntz(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), part(6).try_cast("decimal(8,6)"))
    return F.when(ok, ts)


def file_name(path: Column | str) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def archive_time(name: Column | str) -> Column:
    """Extract time from an archive file name such as '12082026_900am.zip'.

    Hours run 1-12 on a 12-hour clock (12am is midnight, 'noon' means pm),
    minutes 00-59, and the date must exist; anything else gives null.
    """
    n = _c(name)

    def part(i: int) -> Column:
        return F.regexp_extract(n, _ARCHIVE, i)

    hour12 = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    is_pm = F.lower(part(6)).isin("pm", "noon")
    hour24 = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(is_pm, 12).otherwise(0)
    valid = n.rlike(_ARCHIVE) & hour12.between(1, 12) & minute.between(0, 59)
    ts = F.try_make_timestamp_ntz(
        part(3).try_cast("int"), part(1).try_cast("int"), part(2).try_cast("int"),
        hour24, minute, F.lit(0).cast("decimal(8,6)"))
    return F.when(valid, ts)


def updated_label(ts: Column | str) -> Column:
    """'Last Updated: 9:00 am on 12/8/2026'; null stays null."""
    t = _c(ts)
    return F.concat(F.lit("Last Updated: "), F.lower(F.date_format(t, "h:mm a")),
                    F.lit(" on "), F.date_format(t, "M/d/yyyy"))


def run_stamp(ts: Column | str) -> Column:
    """Output-file stamp such as '2026-12-08_09AM'; null stays null."""
    return F.date_format(_c(ts), "yyyy-MM-dd_hha")
