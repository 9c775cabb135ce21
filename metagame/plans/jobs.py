"""The named jobs of the package.

Every job takes a ``SparkSession`` and a dataset folder (holding the raw tables
``tournament_docs``, ``site_pages``, ``card_pages`` and ``card_sets`` as Parquet) plus keyword
parameters, and returns a DataFrame. Refresh jobs also write their table under
``metagame.session.warehouse_dir`` (replacing it) and return the table as written.
"""

from __future__ import annotations

import hashlib
import json
import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metagame.operators import catalog as cat
from metagame.operators import documents as docs_ops
from metagame.operators import approx, comparisons, graph, history, insights, learning, matchups, packages, pages, privacy, ratings, register, reports, season_counts, staging, strict, timeline
from metagame.operators.decks import deck_key, deck_results
from metagame.operators.joins import broadcast_checked
from metagame.plans.dataset import Dataset, StoredTables
from metagame.session import prepare, storage_root, warehouse_dir
from metagame.streaming import jobs as stream_jobs
from metagame.sources.documents import read_documents, write_documents
from metagame.sources.pages import read_page_folder, write_page_folder
from metagame.sources.snapshots import files_digest, latest_snapshot, new_id, write_snapshot
from metagame.sources.tables import table_path


def write_table(spark: SparkSession, df: DataFrame, name: str,
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a new snapshot of warehouse table ``name``, which replaces the current one.

    Nothing is deleted: the table's current content is its newest snapshot
    (``metagame.sources.snapshots``). Returns the snapshot as written.
    """
    path = write_snapshot(df, warehouse_dir(spark), name, list(partition_by) if partition_by else None)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for ``name`` under the warehouse folder."""
    return warehouse_dir(spark).rstrip("/") + f"/{name}/snapshot={new_id()}"


def _dataset_tag(base_dir: str) -> str:
    """A name for a dataset folder, to keep what is stored for one apart from the others."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]


# Staging and refresh jobs -------------------------------------------------------------------

def stage_tournaments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the tournaments table (documents with an unparsable date go to the rejects)."""
    ds = Dataset(spark, base_dir)
    write_table(spark, staging.document_rejects(ds.docs), "document_rejects")
    return write_table(spark, ds.tournaments, "tournaments")


def stage_deck_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deck cards table: one row per decklist line of the current documents."""
    return write_table(spark, Dataset(spark, base_dir).deck_cards, "deck_cards")


def stage_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the matches table (matches with a NULL score go to the rejects)."""
    ds = Dataset(spark, base_dir)
    write_table(spark, staging.document_rejects(ds.docs), "document_rejects")
    return write_table(spark, ds.matches, "matches")


def document_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejects table: unloadable document content with a reason."""
    return write_table(spark, staging.document_rejects(Dataset(spark, base_dir).docs),
                       "document_rejects")


def strict_document_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load tournaments, deck cards and matches from faultless deliveries only, and report every fault of the others.

    A tournament has the rows of its last faultless delivery. The three tables are written first and then named
    together in one ``loads`` row, so readers (``strict_tables``) see a delivery in all of them or in none.
    """
    ds = Dataset(spark, base_dir)
    checked = strict.checked_deliveries(ds.docs).checkpoint()
    summary = strict.load_summary(checked).checkpoint()
    accepted = ds.of_documents(strict.kept_deliveries(ds.docs, checked, summary))
    root = f"{warehouse_dir(spark)}/strict/{_dataset_tag(base_dir)}"
    write_snapshot(strict.refused_deliveries(checked), root, "refused_deliveries")
    paths = {name: write_snapshot(getattr(accepted, name), root, name) for name in ("tournaments", "deck_cards", "matches")}
    write_snapshot(spark.createDataFrame([tuple(paths.values())], [*paths]).coalesce(1), root, "loads")
    return summary


def strict_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The tables that the last complete strict load of a dataset wrote, by name; none before the first one."""
    load = latest_snapshot(spark, f"{warehouse_dir(spark)}/strict/{_dataset_tag(base_dir)}", "loads")
    return {} if load is None else {name: spark.read.parquet(path) for name, path in load.first().asDict().items()}


def deck_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the decks of all deliveries to the dataset's lasting deck register, month by month."""
    return register.register_all(Dataset(spark, base_dir).docs, f"{warehouse_dir(spark)}/deck_register/{_dataset_tag(base_dir)}")


def card_catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the Pokémon card catalog parsed from card pages."""
    return write_table(spark, Dataset(spark, base_dir).catalog, "card_catalog")


def card_dim_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the distinct card dimension of every decklist line."""
    return write_table(spark, cat.card_dim(Dataset(spark, base_dir).docs), "card_dim")


def deck_results_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deck results mart, partitioned by season for pruning by the dashboard."""
    return write_table(spark, Dataset(spark, base_dir).deck_results, "deck_results",
                       partition_by=["season"])


def deck_results_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every past state of the deck results mart: each row with the period in which it held."""
    versions = Dataset(spark, base_dir)
    versions.docs = history.delivered_versions(versions.docs)
    return write_table(spark, history.deck_results_history(versions.docs, versions.deck_results), "deck_results_history")


# Staged views ------------------------------------------------------------------------------

def player_decks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's exact deck per tournament."""
    return Dataset(spark, base_dir).player_decks


def player_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, wins and draws per tournament and player."""
    return Dataset(spark, base_dir).player_records


def tournament_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season label of every tournament with deck lines."""
    return Dataset(spark, base_dir).seasons


def attendance_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start time and entrants of every staged tournament."""
    return reports.attendance_series(_tables(spark, base_dir).tournaments)


def unknown_card_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pokémon card URLs in decks that the catalog lacks."""
    ds = Dataset(spark, base_dir)
    return cat.unknown_card_urls(ds.deck_cards, ds.catalog, ds.small_catalog)


def card_urls_to_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pokémon card pages still to fetch."""
    ds = Dataset(spark, base_dir)
    return cat.card_urls_to_fetch(ds.docs, ds.card_pages)


# Dashboard ---------------------------------------------------------------------------------

STORED = ["tournaments", "deck_cards", "card_dim", "card_catalog", "matches", "deck_results"]


def _inputs_digest(spark: SparkSession, base_dir: str) -> str:
    return files_digest(spark, [table_path(base_dir, name) for name in ("tournament_docs", "card_pages", "card_sets")])


def warehouse_refresh(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Store every table that the dashboard reads, so that its answers no longer need the documents.

    Handles are stored as salted hashes; the salt is that of ``pseudonymize_players``. Each refresh writes
    all tables anew and names them in one ``refreshes`` row at its end, so readers see either all of the
    earlier tables or all of the new ones. Returns each table's rows and tournaments.
    """
    ds = Dataset(spark, base_dir)
    salt = _salt(spark, salt)
    digest = _inputs_digest(spark, base_dir)
    built = {"tournaments": ds.tournaments, "deck_cards": privacy.pseudonymize_deck_cards(ds.deck_cards, salt),
             "card_dim": cat.card_dim(ds.docs), "card_catalog": ds.catalog,
             "matches": privacy.pseudonymize_matches(ds.matches, salt), "deck_results": ds.deck_results}
    root, counts, paths = f"{warehouse_dir(spark)}/stored/{_dataset_tag(base_dir)}", [], []
    for name in STORED:
        path = write_snapshot(built[name], root, name)
        rows = spark.read.schema(built[name].schema).parquet(path)
        n = F.countDistinct("tournament_id") if "tournament_id" in rows.columns else F.lit(None).cast("long")
        counts.append(rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), n.alias("n_tournaments")))
        paths.append((digest, name, path, built[name].schema.json()))
    write_snapshot(spark.createDataFrame(paths, "inputs string, name string, path string, schema string").coalesce(1), root, "refreshes")
    return reduce(DataFrame.unionByName, counts)


def _tables(spark: SparkSession, base_dir: str) -> Dataset | StoredTables:
    """The stored tables if they were made from the files that the dataset holds now, else the dataset."""
    ds = Dataset(spark, base_dir)
    refresh = latest_snapshot(spark, f"{warehouse_dir(spark)}/stored/{_dataset_tag(base_dir)}", "refreshes")
    stored = refresh.collect() if refresh is not None else []  # one row a table
    if not stored or stored[0]["inputs"] != _inputs_digest(spark, base_dir):
        return ds
    return StoredTables({r["name"]: spark.read.schema(StructType.fromJson(json.loads(r["schema"]))).parquet(r["path"]) for r in stored})


def filtered_deck_results(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                          min_matches: int = 10) -> DataFrame:
    """Complete mart rows in the chosen seasons with enough matches."""
    return reports.filtered_deck_results(_tables(spark, base_dir).deck_results, seasons, min_matches)


def deck_season_stats(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                      min_matches: int = 10) -> DataFrame:
    """Mean tournament win rate and match total per deck and season."""
    return reports.deck_season_stats(filtered_deck_results(spark, base_dir, seasons, min_matches))


def deck_season_points(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                       min_matches: int = 10) -> DataFrame:
    """Deck-season chart points with their volume weight."""
    return reports.deck_season_points(deck_season_stats(spark, base_dir, seasons, min_matches))


def popular_decks(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                  share: float = 0.001) -> DataFrame:
    """Deck-seasons above a share of all matches."""
    return reports.popular_decks(_tables(spark, base_dir).deck_results, seasons, share)


def top_decks(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
              share: float = 0.001) -> DataFrame:
    """The leaderboard of the ten best popular deck-seasons."""
    return reports.top_decks(popular_decks(spark, base_dir, seasons, share))


def deck_trend(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
               min_matches: int = 10) -> DataFrame:
    """Win-rate series of decks seen in several seasons."""
    return reports.deck_trend(deck_season_stats(spark, base_dir, seasons, min_matches))


def season_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seasons a user can choose."""
    return reports.season_options(_tables(spark, base_dir).deck_results)


def kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts, unfiltered."""
    ds = _tables(spark, base_dir)
    return reports.kpis(ds.deck_results, ds.catalog, ds.deck_cards)


def approx_kpis(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Headline counts from HyperLogLog++ sketches."""
    ds = _tables(spark, base_dir)
    return reports.approx_kpis(ds.deck_results, ds.catalog, ds.deck_cards, rsd)


def cards_in_scope(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                   min_matches: int = 10) -> DataFrame:
    """Catalogued deck lines whose set is a surviving season."""
    return _cards_in_scope(Dataset(spark, base_dir), seasons, min_matches)


def _cards_in_scope(ds: Dataset | StoredTables, seasons: Sequence[str] | None, min_matches: int) -> DataFrame:
    filtered = reports.filtered_deck_results(ds.deck_results, seasons, min_matches)
    return reports.cards_in_scope(ds.deck_cards, ds.catalog, filtered, ds.small_catalog)


def card_copies(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                min_matches: int = 10) -> DataFrame:
    """Copies played per set and card name."""
    return reports.card_copies(_cards_in_scope(_tables(spark, base_dir), seasons, min_matches))


def card_usage_share(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                     min_matches: int = 10) -> DataFrame:
    """Each card's share of its set's copies."""
    return reports.card_usage_share(card_copies(spark, base_dir, seasons, min_matches))


def top_cards_per_set(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                      min_matches: int = 10, n: int = 5) -> DataFrame:
    """The most played cards of each set."""
    return reports.top_cards_per_set(card_usage_share(spark, base_dir, seasons, min_matches), n)


# Insights ----------------------------------------------------------------------------------

def _current(ds: Dataset, *cols: str) -> DataFrame:
    return docs_ops.current_documents_in_place(ds.docs.select("id", "source_file", "received_at", *cols))


def country_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and players per country."""
    return insights.country_participation(_current(Dataset(spark, base_dir), "players"))


def format_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournaments and entrants per format."""
    return insights.format_breakdown(Dataset(spark, base_dir).tournaments)


def organizer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity per organizer."""
    return insights.organizer_summary(Dataset(spark, base_dir).tournaments)


def card_first_appearance(spark: SparkSession, base_dir: str) -> DataFrame:
    """First play and spread of every card URL."""
    ds = Dataset(spark, base_dir)
    return insights.card_first_appearance(ds.deck_cards, ds.tournaments)


def deck_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First appearance and spread of every exact deck."""
    ds = Dataset(spark, base_dir)
    return insights.deck_first_seen(ds.player_decks, ds.tournaments)


def draw_rate_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw rate per season."""
    ds = Dataset(spark, base_dir)
    return insights.draw_rate_by_season(ds.matches, ds.seasons)


def season_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per season."""
    ds = Dataset(spark, base_dir)
    return insights.season_report(ds.tournaments, ds.seasons, ds.matches, ds.player_decks)


def season_player_leaderboard(spark: SparkSession, base_dir: str, min_matches: int = 30,
                              n: int = 20) -> DataFrame:
    """Best players of each season."""
    ds = Dataset(spark, base_dir)
    return insights.season_player_leaderboard(ds.player_records, ds.seasons, min_matches, n)


def player_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career totals per player handle."""
    ds = Dataset(spark, base_dir)
    return insights.player_history(ds.player_decks, ds.player_records)


def deck_popularity_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each season's players per deck."""
    ds = Dataset(spark, base_dir)
    return insights.deck_popularity_share(ds.player_decks, ds.seasons)


def season_card_usage(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Most used cards per season."""
    ds = Dataset(spark, base_dir)
    return insights.season_card_usage(ds.named_decks, ds.player_records, ds.seasons, n)


def season_card_win_rate(spark: SparkSession, base_dir: str, min_matches: int = 50,
                         n: int = 10) -> DataFrame:
    """Best cards per season by win rate."""
    ds = Dataset(spark, base_dir)
    return insights.season_card_win_rate(ds.named_decks, ds.player_records, ds.seasons, min_matches, n)


def card_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card usage and win rate season by season."""
    ds = Dataset(spark, base_dir)
    return insights.card_trend(ds.named_decks, ds.player_records, ds.seasons)


def card_timeline(spark: SparkSession, base_dir: str, penalty: float = 10) -> DataFrame:
    """Card usage and win rate day by day, with the days on which usage turned to a new level."""
    ds = Dataset(spark, base_dir)
    return timeline.card_timeline(ds.named_decks, ds.player_records, ds.tournaments, penalty)


def card_packages(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Groups of three and more cards played together in each season, and how their decks do."""
    ds = Dataset(spark, base_dir)
    return packages.card_packages(ds.named_decks, ds.player_records, ds.seasons, min_share)


def season_choice_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts of every choice of seasons, answered from one stored summary per season."""
    ds = Dataset(spark, base_dir)
    stored = write_table(spark, season_counts.season_summaries(ds.named_decks, ds.seasons), f"season_summaries/{_dataset_tag(base_dir)}")
    return season_counts.season_choice_counts(stored)


def card_synergy(spark: SparkSession, base_dir: str, min_support: int = 20) -> DataFrame:
    """Card pairs played together."""
    ds = Dataset(spark, base_dir)
    return insights.card_synergy(ds.named_decks, ds.player_records, min_support)


def counter_picks(spark: SparkSession, base_dir: str, min_matches: int = 20) -> DataFrame:
    """Deck against deck records per season."""
    ds = Dataset(spark, base_dir)
    return insights.counter_picks(ds.matches, ds.player_decks, ds.seasons, min_matches)


def _keyed_matchups(ds: Dataset) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Player decks, seasons, matchups without a minimum and each season's popular decks, with decks by their keys.

    Deck strings are made once, for the keys; player decks and seasons are then kept, as all others need them.
    """
    decks, seasons = insights.by_deck_key(ds.player_decks).checkpoint(), ds.seasons.checkpoint()
    popular = matchups.season_popular_decks(deck_results(decks, ds.player_records, seasons)).checkpoint()
    return decks, seasons, insights.keyed_counter_picks(ds.matches, decks, seasons), popular


def _with_deck_names(ds: Dataset, rows: DataFrame, *columns: str) -> DataFrame:
    """A small result with deck strings in place of deck keys; only the strings of its own decks are moved."""
    rows = rows.checkpoint()
    keys = broadcast_checked(rows.select(F.col(columns[0]).alias("_key")).distinct())
    named = ds.player_decks.select("deck").join(keys, F.col("_key") == deck_key(), "left_semi")
    return insights.name_decks(rows, named, *columns).select(rows.columns)


def deck_matchup_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and strengths of each season's popular decks against each other."""
    ds = Dataset(spark, base_dir)
    _, _, pairs, popular = _keyed_matchups(ds)
    pairs = pairs.checkpoint()
    matrix = matchups.deck_matchup_matrix(pairs, popular, matchups.paired_strengths(pairs))
    return _with_deck_names(ds, matrix, "deck", "opponent")


def best_deck_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which decks to bring to a season's tournaments: scores against the field, and the mix that no deck beats."""
    ds = Dataset(spark, base_dir)
    decks, seasons, pairs, popular = _keyed_matchups(ds)
    return _with_deck_names(ds, matchups.best_deck_mix(pairs, popular, insights.deck_popularity_share(decks, seasons)), "deck")


def card_counter_picks(spark: SparkSession, base_dir: str, min_matches: int = 20) -> DataFrame:
    """Card against deck records per season."""
    ds = Dataset(spark, base_dir)
    return insights.card_counter_picks(ds.matches, ds.named_decks, ds.seasons, min_matches)


def deck_top_finishes(spark: SparkSession, base_dir: str, places: int = 8) -> DataFrame:
    """Which decks reach the top places more often than the size of the field suggests."""
    ds = Dataset(spark, base_dir)
    players = _current(ds, "players").select(F.col("id").alias("tournament_id"), F.explode("players").alias("p"))
    placings = players.select("tournament_id", F.col("p.id").alias("player_id"), F.col("p.placing").alias("placing"))
    return comparisons.deck_top_finishes(ds.player_decks, placings, ds.seasons, places)


def card_swap_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which card exchanges improve a deck."""
    ds = Dataset(spark, base_dir)
    return comparisons.card_swap_effect(insights.deck_outcomes(ds.player_decks, ds.player_records), ds.deck_cards, ds.seasons)


# Feed audits -------------------------------------------------------------------------------

def latest_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the delivered documents into the dataset's current-document table and list its rows."""
    ds = Dataset(spark, base_dir)
    name = f"current_documents/{_dataset_tag(base_dir)}"
    incoming = docs_ops.latest_documents(ds.docs)
    current = latest_snapshot(spark, warehouse_dir(spark), name)
    merged = incoming if current is None else docs_ops.merge_latest(current, incoming)
    written = write_table(spark, merged, name)
    return written.select("id", "source_file", "received_at", "n_matches")


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournaments delivered more than once."""
    return docs_ops.duplicate_delivery_report(Dataset(spark, base_dir).docs)


def late_document_report(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Deliveries that arrived long after their tournament started."""
    return docs_ops.late_document_report(Dataset(spark, base_dir).docs, days)


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players, decklists and matches per current document."""
    return docs_ops.ingest_summary(_current(Dataset(spark, base_dir), "players", "matches"))


def document_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the current documents as JSON Lines (NULL fields kept) and read them back."""
    ds = Dataset(spark, base_dir)
    current = docs_ops.current_documents_in_place(ds.docs)
    target = path or _new_folder(spark, "documents_export")
    write_documents(current, target)
    return read_documents(spark, target)


def _salt(spark: SparkSession, salt: str | None) -> str:
    """The given salt, or that of the session setting ``spark.metagame.salt``, which should be kept secret."""
    salt = salt or spark.conf.get("spark.metagame.salt", None)
    if not salt:
        warnings.warn("spark.metagame.salt is not set: handles hashed with the public default can be found by trying names", stacklevel=3)
    return salt or "metagame"


def pseudonymize_players(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Write pseudonymised matches, deck cards and documents; return the matches."""
    ds = Dataset(spark, base_dir)
    salt = _salt(spark, salt)
    write_table(spark, privacy.pseudonymize_deck_cards(ds.deck_cards, salt), "shared_deck_cards")
    write_documents(privacy.pseudonymize_documents(docs_ops.current_documents_in_place(ds.docs), salt),
                    _new_folder(spark, "shared_documents"))
    return write_table(spark, privacy.pseudonymize_matches(ds.matches, salt), "shared_matches")


# Approximate answers -----------------------------------------------------------------------

def approx_top_cards(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Card URLs above a share of all copies, found with a one-pass heavy-hitter summary."""
    return approx.approx_top_cards(Dataset(spark, base_dir).deck_cards, share)


def deck_win_rate_quantiles(spark: SparkSession, base_dir: str,
                            seasons: Sequence[str] | None = None,
                            min_matches: int = 10) -> DataFrame:
    """Approximate quantiles of tournament win rates per season."""
    filtered = reports.filtered_deck_results(Dataset(spark, base_dir).deck_results, seasons,
                                             min_matches)
    return approx.win_rate_quantiles(filtered)


# Crawled pages -----------------------------------------------------------------------------

def page_store_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the page store: one page per page key from repeated fetches."""
    return write_table(spark, pages.page_store(Dataset(spark, base_dir).site_pages), "page_store")


def list_pages_to_come(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later list pages the crawl must still visit."""
    return pages.list_pages_to_come(Dataset(spark, base_dir).site_pages)


def missing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site pages the crawl still needs."""
    return pages.missing_pages(Dataset(spark, base_dir).site_pages)


def new_tournaments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed tournaments with no delivered document."""
    ds = Dataset(spark, base_dir)
    return pages.new_tournaments(ds.site_pages, ds.docs)


def site_crawl_collect(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write one JSON document per newly finished tournament from the crawled pages."""
    ds = Dataset(spark, base_dir)
    collected, rejects = pages.collect_tournaments(ds.site_pages, ds.docs)
    write_table(spark, rejects, "crawl_rejects")
    target = path or _new_folder(spark, "collected_documents")
    write_documents(collected, target)
    return read_documents(spark, target)


def saved_crawl_to_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deck results of tournaments that are known from saved site pages only.

    Saves the page store as a folder of HTML files, builds and writes a document for every tournament
    in it that was never delivered, and takes these documents through the same steps as delivered ones.
    """
    ds = Dataset(spark, base_dir)
    folder = _new_folder(spark, "saved_pages")
    write_page_folder(pages.page_store(ds.site_pages), folder)
    found = pages.linked_pages(read_page_folder(spark, folder)).checkpoint()
    collected, rejects = pages.tournaments_of_pages(found, ds.docs)
    write_table(spark, rejects, "crawl_rejects")
    target = _new_folder(spark, "collected_documents")
    write_documents(collected, target)
    documents = (read_documents(spark, target).withColumn("source_file", F.concat("id", F.lit(".json")))
                 .withColumn("received_at", F.current_timestamp()).select(ds.docs.columns))
    return ds.of_documents(documents).deck_results


# Streams -----------------------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str, landing_dir: str) -> tuple[str, str]:
    """Output root and checkpoint of stream ``name`` over ``landing_dir`` (stable across runs)."""
    base = storage_root(spark) + f"/streams/{name}-{_dataset_tag(landing_dir)}"
    return base + "/tables", base + "/checkpoint"


def incremental_document_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage tournament headers from the documents read as a stream, each tournament once."""
    prepare(spark)
    root, ckpt = _stream_folders(spark, "incremental_document_ingest", base_dir)
    return stream_jobs.incremental_document_ingest(spark, base_dir, root, ckpt)


def daily_attendance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournaments and entrants per day, maintained as documents arrive."""
    prepare(spark)
    root, ckpt = _stream_folders(spark, "daily_attendance_stream", base_dir)
    return stream_jobs.daily_attendance_stream(spark, base_dir, root, ckpt)


def live_deck_results_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deck results mart kept current as documents stream in."""
    ds = Dataset(spark, base_dir)
    root, ckpt = _stream_folders(spark, "live_deck_results_stream", base_dir)
    catalog = write_table(spark, ds.catalog, "card_catalog")
    return stream_jobs.live_deck_results_stream(spark, base_dir, catalog, ds.card_sets, root, ckpt)


# Graph and models --------------------------------------------------------------------------

def near_duplicate_decks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Families of decks that differ by small edits."""
    return graph.deck_families(Dataset(spark, base_dir).deck_contents)


def player_elo_ratings(spark: SparkSession, base_dir: str, max_matches: int = 1_000_000) -> DataFrame:
    """Elo rating of every player after replaying all matches in time order."""
    ds = Dataset(spark, base_dir)
    return ratings.elo_ratings(ds.matches, ds.tournaments, max_matches)


def player_rating_history(spark: SparkSession, base_dir: str, max_matches: int = 1_000_000) -> DataFrame:
    """Each player's Elo rating and match count after every tournament they played.

    Output: ``player_id, tournament_id, started_at, rating, n_matches``; the last row of a player
    equals their ``player_elo_ratings`` row.
    """
    ds = Dataset(spark, base_dir)
    return ratings.elo_rating_history(ds.matches, ds.tournaments, max_matches)


def deck_matchup_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strength of every deck, from the head-to-head results of all decks and the cards they share.

    Output: ``deck, strength, n_matches, win_rate``; strength is on the log-odds scale, so two
    decks' strength difference gives the model's odds of one beating the other. A deck that never
    met another one is rated by its cards, with 0 matches and no win rate.
    """
    ds = Dataset(spark, base_dir)
    pairs = insights.deck_pair_results(ds.matches, insights.by_deck_key(ds.player_decks)).checkpoint()
    totals = pairs.groupBy("deck").agg(F.sum("n_matches").alias("n_matches"), F.sum("wins").alias("w"))
    cards = insights.deck_name_sets(ds.named_decks).withColumn("key", deck_key()).checkpoint()
    rated = ratings.bradley_terry(pairs, cards.select(F.col("key").alias("deck"), "names"))
    return (rated.join(totals, "deck", "left").withColumnRenamed("deck", "key").join(cards.select("key", "deck"), "key")
            .select("deck", "strength", F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
                    (F.col("w") / F.col("n_matches")).alias("win_rate")))


def deck_archetype_clusters(spark: SparkSession, base_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Deck archetypes learned by k-means on card content."""
    ds = Dataset(spark, base_dir)
    return learning.archetype_clusters(ds.deck_contents, k, seed)


def match_outcome_model(spark: SparkSession, base_dir: str, train_share: float = 0.8) -> DataFrame:
    """Fit the match outcome model on earlier matches; return train and held-out metrics.

    The model is saved under the warehouse folder as ``match_outcome_model``.
    """
    ds = Dataset(spark, base_dir)
    features = learning.match_features(ds.matches, ds.tournaments, ds.player_records,
                                       ds.player_decks, ds.deck_results).checkpoint()
    model, metrics = learning.match_outcome_model(features, train_share)
    model.write().save(_new_folder(spark, "match_outcome_model"))
    return metrics


# Dashboard refresh -------------------------------------------------------------------------

def metagame_dashboard(spark: SparkSession, base_dir: str, seasons: Sequence[str] | None = None,
                       min_matches: int = 10, share: float = 0.001, n_cards: int = 5) -> DataFrame:
    """Refresh every dashboard answer at once for the chosen filters.

    The mart is built and written once; the counts, leaderboard, deck trends, chart points and
    card usage are then computed from the written mart and catalog, and each is written under
    ``dashboard/``. Returns one row per answer: its name, row count and location.
    """
    ds = Dataset(spark, base_dir)
    results = write_table(spark, ds.deck_results, "deck_results", partition_by=["season"])
    catalog = write_table(spark, ds.catalog, "card_catalog")
    deck_cards = write_table(spark, ds.deck_cards, "deck_cards")
    filtered = reports.filtered_deck_results(results, seasons, min_matches)
    stats = reports.deck_season_stats(filtered)
    shares = reports.card_usage_share(reports.card_copies(
        reports.cards_in_scope(deck_cards, catalog, filtered)))
    answers = {
        "kpis": reports.kpis(results, catalog, deck_cards),
        "season_options": reports.season_options(results),
        "top_decks": reports.top_decks(reports.popular_decks(results, seasons, share)),
        "deck_season_points": reports.deck_season_points(stats),
        "deck_trend": reports.deck_trend(stats),
        "top_cards_per_set": reports.top_cards_per_set(shares, n_cards),
    }
    rows = []
    for name, df in answers.items():
        path = write_snapshot(df, warehouse_dir(spark), f"dashboard/{name}")
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "answer string, n_rows long, path string")


def archetype_season_share(spark: SparkSession, base_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Share of each season's players per learned deck archetype.

    Decks are clustered as in ``deck_archetype_clusters``; each player deck with a known season
    counts for its deck's archetype. Output: ``season, archetype, signature, n_players, share``.
    """
    ds = Dataset(spark, base_dir)
    clusters = learning.archetype_clusters(ds.deck_contents, k, seed).select(
        "deck", "archetype", "signature")
    # Players are counted by season and deck first, so a popular deck meets its cluster in a few rows.
    players = (ds.player_decks.select("tournament_id", "deck")
               .join(ds.seasons.where(F.col("season").isNotNull()).select("tournament_id", "season"),
                     "tournament_id")
               .groupBy("season", "deck").agg(F.count(F.lit(1)).alias("n_players")))
    per = (players.join(clusters, "deck")
           .groupBy("season", "archetype", "signature").agg(F.sum("n_players").alias("n_players")))
    totals = per.groupBy("season").agg(F.sum("n_players").alias("_total"))
    return (per.join(totals, "season")
            .select("season", "archetype", "signature", "n_players",
                    (F.col("n_players") / F.col("_total")).alias("share")))
