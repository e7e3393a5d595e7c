"""Vote-center names: the rewrite rules that make vote-file names match the
site file, the type read from opening hours, and title case for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site-name rewrite rules, applied in this order, each to the result of the one
# before. Fields: guard (case-sensitive substring), text to find, replacement,
# and whether the replacement becomes the whole name. A rewrite changes every
# occurrence of the found text.
NAME_RULES: list[tuple[str, str, str, bool]] = [
    ("DOCKWEILER", "", "DOCKWEILER YOUTH CENTER - COMMUNITY ROOMS A, B AND C", True),
    ("FLEX VOTE", " - RR/CC", "", False),
    ("FOUR POINTS BY SHERATON LA WESTSIDE", " AND ", "/", False),
    ("LENNOX PARK - COMMUNITY ROOM", " AND ", "&", False),
    ("LOS ANGELES MISSION COLLEGE", " 1", "", False),
    ("MOBILE VOTE CENTER", " - RR/CC", "", False),
    ("POP UP", " - RR/CC", "", False),
    ("SKIRBALL", " 1", "", False),
    ("DOROTHY CHANDLER", "CHANDLER", "CHANDLER,", False),
]

# Opening-hours text that marks an eleven-day vote center.
ELEVEN_DAY_MARKER = "OCTOBER 24"


def _rules_literal(rules: list[tuple[str, str, str, bool]]) -> Column:
    return F.array(*[
        F.struct(
            F.lit(guard).alias("guard"),
            F.lit(find).alias("find"),
            F.lit(repl).alias("repl"),
            F.lit(whole).alias("whole"),
        )
        for guard, find, repl, whole in rules
    ])


def apply_name_rules(col: Column | str,
                     rules: list[tuple[str, str, str, bool]] | None = None) -> Column:
    """Apply the ordered, guarded rewrites as one fold over a literal rule array.

    A fold keeps the expression size linear in the number of rules, where
    nesting ``when`` calls would repeat the input in every branch.
    """
    c = F.col(col) if isinstance(col, str) else col
    rule_array = _rules_literal(NAME_RULES if rules is None else rules)

    def step(acc: Column, rule: Column) -> Column:
        rewritten = F.when(rule["whole"], rule["repl"]).otherwise(
            F.replace(acc, rule["find"], rule["repl"]))
        return F.when(acc.contains(rule["guard"]), rewritten).otherwise(acc)

    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.aggregate(rule_array, c, step))


def site_type(hours: Column | str, marker: str = ELEVEN_DAY_MARKER) -> Column:
    """'Eleven-Day' when the hours mention the marker, else 'Five-Day'; null hours give null."""
    h = F.col(hours) if isinstance(hours, str) else hours
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when(h.contains(marker), F.lit("Eleven-Day"))
            .otherwise(F.lit("Five-Day")))


def title_case(col: Column | str) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case the rest.

    "ST. MARY'S HALL-GYM" gives "St. Mary'S Hall-Gym" and '3RD STREET A&B'
    gives '3Rd Street A&B'. The text is split just before every letter that
    follows a non-letter, and each piece gets an upper-case first character.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), r"(?<=\P{L})(?=\p{L})")
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                  F.substring(p, 2, 1 << 30)))
    return F.array_join(cased, "")
