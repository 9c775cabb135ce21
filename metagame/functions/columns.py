"""Scalar column functions, all JVM-side so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted start-time form: ISO-8601 with a literal ".000Z" suffix.
START_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000Z\z"
START_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'.000Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_start_time(date: Column | str) -> Column:
    """The start time as a UTC timestamp, or NULL when the text is not exactly the accepted form.

    The session time zone must be UTC (see ``metagame.session``): the text carries a literal Z.
    """
    d = _col(date)
    return F.when(d.rlike(START_TIME_PATTERN),
                  F.try_to_timestamp(d, F.lit(START_TIME_FORMAT)))


def valid_start_time(date: Column | str) -> Column:
    """True when ``date`` parses as a start time."""
    return parse_start_time(date).isNotNull()


def all_digits_to_int(text: Column | str) -> Column:
    """The integer of a text made only of ASCII digits, else NULL (also on overflow)."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def winner(player1: Column | str, score1: Column | str,
           player2: Column | str, score2: Column | str) -> Column:
    """The player with the higher score; NULL on equal scores (a draw)."""
    s1, s2 = _col(score1), _col(score2)
    return F.when(s1 > s2, _col(player1)).when(s2 > s1, _col(player2))


def half_up_rate(wins: Column | str, matches: Column | str) -> Column:
    """``wins / matches`` rounded half-up to 2 decimals, computed exactly on integers.

    ``(200 w + n) div (2 n) / 100`` is the half-up rounding of ``w / n`` to hundredths, with no
    binary floating-point tie errors. NULL when ``matches`` is NULL or 0.
    """
    w, n = _col(wins).cast("long"), _col(matches).cast("long")
    return F.when(n > 0, F.floor((F.lit(200) * w + n) / (F.lit(2) * n)) / F.lit(100.0))


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double half-to-even the way NumPy does: ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def percent_label(rate: Column | str) -> Column:
    """A rate as a percent label with 2 decimals at most and at least one: ``57.5%``, ``100.0%``."""
    pct = round_half_even(_col(rate) * F.lit(100.0), 2)
    return F.concat(pct.cast("string"), F.lit("%"))


def volume_weight(total_matches: Column | str) -> Column:
    """Marker weight of a deck-season point: ``log10(matches + 1) ** 1.75``."""
    return F.pow(F.log10(_col(total_matches) + F.lit(1)), F.lit(1.75))


def set_code_of_url(url: Column | str) -> Column:
    """The path segment after ``/cards/`` in a card URL, else NULL."""
    return F.nullif(F.regexp_extract(_col(url), r"/cards/([^/]+)/", 1), F.lit(""))


def page_key(url: Column | str) -> Column:
    """Storage key of a page URL: only Unicode letters, digits and ``/`` are kept."""
    return F.regexp_replace(_col(url), r"[^\p{L}\p{N}/]", "")
