"""The card catalog and the card dimension.

The catalog holds one row per Pokémon card URL used in any decklist, parsed from the earliest
successful fetch of its card page. Card pages are few and of fixed number (one per printed card),
so the catalog is small; joins against it are planned by adaptive execution, which broadcasts it
only after measuring it below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a
sort-merge join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.functions import set_code_of_url
from metagame.functions.html import class_pattern, element_inner, html_unescape, strip_tags, unicode_strip
from metagame.operators.joins import broadcast_checked

CATALOG_COLUMNS = ["card_url", "name", "element", "hp", "stage", "evolves_from", "weakness",
                   "retreat", "set_code"]


def all_decklist_lines(docs: DataFrame) -> DataFrame:
    """Every decklist line of every delivery (copies and partial versions included)."""
    players = docs.select(F.explode("players").alias("p"))
    return players.select(F.explode("p.decklist").alias("l")).select(
        F.col("l.type").alias("card_type"), F.col("l.name").alias("card_name"),
        F.col("l.url").alias("card_url"))


def is_pokemon(card_type) -> F.Column:
    """True for a line whose type lower-cases to ``pokémon``."""
    return F.lower(card_type) == F.lit("pokémon")


def wanted_card_urls(docs: DataFrame) -> DataFrame:
    """Distinct Pokémon card URLs used by any decklist line of any delivery."""
    lines = F.flatten(F.array_compact("players.decklist"))
    urls = F.transform(F.filter(lines, lambda l: is_pokemon(l["type"])), lambda l: l["url"])
    # Each document names a card once, so few rows are left to compare between documents.
    return docs.select(F.explode(F.array_distinct(urls)).alias("card_url")).distinct()


def _has_title(html) -> F.Column:
    return html.rlike("(?s)" + class_pattern("p", "card-text-title"))


def usable_card_pages(pages: DataFrame) -> DataFrame:
    """Per card URL, its earliest successful fetch that has a title block (lowest html on ties)."""
    ok = pages.where((F.col("status") == 200) & _has_title(F.col("html")))
    w = Window.partitionBy("url").orderBy("fetched_at", "html")
    return (ok.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
            .select(F.col("url").alias("card_url"), "html"))


def _link_text(fragment: F.Column) -> F.Column:
    """Text of the first link in an HTML fragment, NULL when it has none."""
    inner = F.regexp_extract(fragment, r"(?s)<a\b[^>]*>(.*?)</a\s*>", 1)
    return F.when(fragment.rlike(r"(?s)<a\b"), strip_tags(inner))


def _text_after_last(lines: F.Column, key: str) -> F.Column:
    """Trimmed text after ``key`` on the last of ``lines``; NULL when there are no lines."""
    last = F.get(lines, F.size(lines) - 1)
    return F.when(F.size(lines) > 0, unicode_strip(F.get(F.split(last, key), 1)))


def parse_card_page(pages: DataFrame) -> DataFrame:
    """Catalog columns parsed from ``(card_url, html)`` rows of card pages with a title block.

    name: the title's first link; element and hp: ``- word - digits HP`` in the title text;
    stage: the first of Basic, Stage 1, Stage 2 found in the type block, whose first link names
    the card it evolves from; weakness and retreat: the text after ``Weakness:`` and
    ``Retreat:`` on their lines, the last such line winning and a line holding both giving only a
    weakness.
    """
    html = F.col("html")
    title = element_inner(html, "p", "card-text-title")
    ctype = element_inner(html, "p", "card-text-type")
    wrr = element_inner(html, "p", "card-text-wrr")
    parsed = pages.select(
        "card_url",
        _link_text(title).alias("_name"),
        strip_tags(title).alias("_title_text"),
        strip_tags(ctype).alias("_type_text"),
        _link_text(ctype).alias("_parent"),
        strip_tags(wrr, "\n").alias("_wrr_text"))
    # Character references are decoded once, on the short extracted values only.
    decoded = parsed.select(
        "card_url", "_type_text",
        *[html_unescape(c).alias(c) for c in ("_name", "_title_text", "_parent", "_wrr_text")])
    title_re = r"(?U)-\s*(\w+)\s*-\s*(\d+)\s*HP"
    has_stats = F.col("_title_text").rlike(title_re)
    t = F.col("_type_text")
    stage = (F.when(t.contains("Basic"), F.lit("Basic"))
             .when(t.contains("Stage 1"), F.lit("Stage 1"))
             .when(t.contains("Stage 2"), F.lit("Stage 2")))
    lines = F.split(F.col("_wrr_text"), "\n")
    weak_lines = F.filter(lines, lambda s: s.contains("Weakness:"))
    retreat_lines = F.filter(lines, lambda s: ~s.contains("Weakness:") & s.contains("Retreat:"))
    return decoded.select(
        "card_url",
        unicode_strip(F.col("_name")).alias("name"),
        F.when(has_stats, F.regexp_extract("_title_text", title_re, 1)).alias("element"),
        F.when(has_stats, F.regexp_extract("_title_text", title_re, 2).try_cast("int")).alias("hp"),
        stage.alias("stage"),
        unicode_strip(F.col("_parent")).alias("evolves_from"),
        _text_after_last(weak_lines, "Weakness:").alias("weakness"),
        _text_after_last(retreat_lines, "Retreat:").alias("retreat"),
        set_code_of_url("card_url").alias("set_code"))


def card_catalog(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """The Pokémon card catalog: one row per wanted card URL that has a usable page."""
    wanted = wanted_card_urls(docs)
    chosen = usable_card_pages(pages).join(wanted, "card_url", "left_semi")
    return parse_card_page(chosen).select(*CATALOG_COLUMNS)


def card_dim(docs: DataFrame) -> DataFrame:
    """Distinct ``(card_type, card_name, card_url)`` over every line of every delivery.

    NULL is a value of its own, as ``distinct`` treats it.
    """
    return all_decklist_lines(docs).distinct()


def card_urls_to_fetch(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Pokémon card URLs with no usable page yet, with the number of lines that use them."""
    lines = all_decklist_lines(docs).where(is_pokemon(F.col("card_type")))
    fetched = usable_card_pages(pages).select("card_url")
    return (lines.groupBy("card_url").agg(F.count(F.lit(1)).alias("n_lines"))
            .join(fetched, "card_url", "left_anti"))


def unknown_card_urls(deck_cards: DataFrame, catalog: DataFrame,
                      small_catalog: bool | None = None) -> DataFrame:
    """Pokémon lines of the staged deck cards whose URL has no catalog row, per URL."""
    lines = deck_cards.where(is_pokemon(F.col("card_type")))
    return (lines.join(broadcast_checked(catalog.select("card_url"), small_catalog), "card_url", "left_anti")
            .groupBy("card_url")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("tournament_id").alias("n_tournaments")))
