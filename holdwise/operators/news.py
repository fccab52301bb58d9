"""Company news: keywords per code, whole-word matching, de-duplication, order.

Matching at scale.  A keyword matches when it occurs in the lower-cased item
text with a word boundary on both sides.  Every word run of a matching keyword
is then a whole token of the text, so each item's distinct tokens are exploded
and equi-joined to a keyword index keyed by token; the index is small and is
broadcast after a size check, so the large item table is never shuffled for the
match.  A keyword made of one word run (or of one run of separators) is decided
by the token equality alone; any other keyword is joined on its longest word
run and confirmed with a boundary regex on that item's text.

Many codes share a keyword such as 'bank', so (code, item) pairs grow with codes
times items.  Items are therefore matched to keywords, and what can be worked
out for each keyword is, before codes come in (:func:`for_codes`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.dates import parse_published
from holdwise.functions.text import (
    NON_WORD_CLASS, WORD_CLASS, clean_company_name, inner_separators, regex_quote, strip_tbk, utrim, word_tokens,
)
from holdwise.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from holdwise.operators.ranking import rank_rows
from holdwise.sources.tables import saved

# Text shown for an item without a title.
NO_TITLE = "(tanpa judul)"
# Source name given to items of the search feed.
SEARCH_SOURCE = "Google News"
# Content shown when neither article text nor a summary is available.
NO_SUMMARY = "Ringkasan tidak tersedia."

ARRIVAL_ORDER = ["fetched_at", "feed_pos", "item_pos", "item_id"]


# ---------------------------------------------------------------- companies

def current_companies(companies: DataFrame) -> DataFrame:
    """One row per trimmed, non-NULL code with the name of its latest line.

    Returns ``code``, ``raw_name`` (as listed) and ``company_name`` ('Tbk.' removed).
    """
    listed = companies.where(F.col("code").isNotNull()).select(
        utrim(F.col("code")).alias("code"), "company_name", "row_pos")
    latest = listed.groupBy("code").agg(F.max_by("company_name", "row_pos").alias("raw_name"))
    return latest.select("code", "raw_name", strip_tbk(F.col("raw_name")).alias("company_name"))


def split_extra_keywords(watchlist: DataFrame) -> DataFrame:
    """Watch-list extras as (code, keyword): split on ',', trimmed, blanks dropped."""
    pieces = watchlist.select("code", F.explode(F.split(F.col("extra_keywords"), ",", -1)).alias("raw"))
    return (pieces.select("code", utrim(F.col("raw")).alias("keyword"))
            .where(F.col("keyword") != "").distinct())


def keyword_rows(companies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(code, keyword) for every code of the company list or the watch list.

    Keywords are the code, the cleaned name and its word tokens longer than
    two characters, and the watch-list extras; exact duplicates drop to one.
    A name that is only 'Tbk' gives the empty keyword, which matches nothing.
    """
    named = current_companies(companies).select(
        "code", F.when(F.col("company_name") != "", clean_company_name(F.col("raw_name"))).alias("clean"))
    name_words = named.where(F.col("clean").isNotNull()).select(
        "code", F.concat(F.array("clean"),
                         F.filter(word_tokens(F.col("clean")), lambda t: F.length(t) > 2)).alias("words"))
    from_names = name_words.select("code", F.explode("words").alias("keyword"))
    codes = named.select("code").unionByName(watchlist.select("code"))
    from_codes = codes.select("code", F.col("code").alias("keyword"))
    extras = split_extra_keywords(watchlist)
    return (from_codes.unionByName(from_names).unionByName(extras)
            .where(F.col("keyword").isNotNull()).distinct())


def expand_aliases(keywords: DataFrame) -> DataFrame:
    """Per code: keywords sorted by lower-case then raw text, joined by ', ', and their count."""
    grouped = keywords.groupBy("code").agg(
        F.array_sort(F.collect_set(F.struct(F.lower("keyword").alias("l"), F.col("keyword").alias("k")))).alias("kw"))
    return grouped.select("code", F.array_join(F.transform("kw", lambda s: s["k"]), ", ").alias("keywords"),
                          F.size("kw").cast("int").alias("n"))


def longest(tokens: Column) -> Column:
    """The longest element of a string array (the first among equals)."""
    ranked = F.transform(tokens, lambda t, i: F.struct((-F.length(t)).alias("l"), i.alias("i"), t.alias("t")))
    return F.array_min(ranked)["t"]


def keyword_index(keywords: DataFrame) -> DataFrame:
    """Keywords keyed by the token they join on, with the regex that confirms them.

    A keyword of several word runs joins on its longest run: every run of a
    matching keyword is a whole token of the text, and a long run is rarer
    than a short one such as 'pt', so fewer items reach the regex.  Keywords
    differing only in case give one index row.
    """
    kw = F.lower(F.col("keyword"))
    word_only = kw.rlike(f"^{WORD_CLASS}+$")
    sep_only = kw.rlike(f"^{NON_WORD_CLASS}+$")
    prefix = F.when(kw.rlike(f"^{WORD_CLASS}"), F.lit(f"(?<!{WORD_CLASS})")).otherwise(F.lit(f"(?<={WORD_CLASS})"))
    suffix = F.when(kw.rlike(f"{WORD_CLASS}$"), F.lit(f"(?!{WORD_CLASS})")).otherwise(F.lit(f"(?={WORD_CLASS})"))
    return keywords.where(kw != "").select(
        "code",
        F.when(word_only | sep_only, kw).otherwise(longest(word_tokens(kw))).alias("token"),
        (word_only | sep_only).alias("exact"),
        F.when(~(word_only | sep_only), F.concat(prefix, regex_quote(kw), suffix)).alias("pattern"),
        sep_only.alias("sep_only"),
        kw.alias("keyword_lower"),
    ).distinct()


# -------------------------------------------------------------------- items

def prepared_items(items: DataFrame) -> DataFrame:
    """Items with trimmed title, link and summary and the lower-cased match text."""
    title = utrim(F.col("title"))
    summary = F.coalesce(utrim(F.col("summary")), F.lit(""))
    return items.select(
        "item_id", "feed_url", "feed_pos", "item_pos", "fetched_at", "published_raw", "source",
        title.alias("title"), utrim(F.col("link")).alias("link"), summary.alias("summary"),
        F.lower(F.concat(title, F.lit(" "), summary)).alias("text"))


def match_pairs(items: DataFrame, keywords: DataFrame, carry: list[str] | None = None, with_keyword: bool = False,
                max_broadcast: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(code, item_id, *carry) for every keyword match; a pair may repeat per keyword.

    ``items`` must come from :func:`prepared_items` and have unique ids.  With
    ``with_keyword`` the lower-cased keyword is a column, too.  Up to
    ``max_broadcast`` keywords are broadcast.  More of them are joined to the
    ids of the items by a shuffle on the token, in which adaptive execution
    splits common tokens; texts follow only where a keyword needs confirming.
    """
    carry = list(carry or [])
    index = keyword_index(keywords)
    stats = index.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("sep_only"), 1)).alias("seps")).first()
    tokens = word_tokens(F.col("text"))
    if stats["seps"]:
        tokens = F.concat(tokens, inner_separators(F.col("text")))
    token = F.explode(F.array_distinct(tokens)).alias("token")
    side = index.drop("sep_only")
    # The substring test is cheap and short-circuits most regex evaluations.
    confirm = F.col("text").contains(F.col("keyword_lower")) & F.regexp_like(F.col("text"), F.col("pattern"))
    found = ["code", "item_id", *(["keyword_lower"] if with_keyword else [])]
    if stats["n"] <= max_broadcast or items.isStreaming:
        side = F.broadcast(side) if stats["n"] <= max_broadcast else side
        pairs = items.select("item_id", "text", *carry, token).join(side, "token").where(F.col("exact") | confirm)
        pairs = pairs.select(*found, *carry)
    else:
        candidates = items.select("item_id", token).join(side, "token")
        unsure = candidates.where(~F.col("exact")).join(items.select("item_id", "text"), "item_id").where(confirm)
        pairs = candidates.where("exact").select(*found).union(unsure.select(*found)).distinct()
        if carry:
            pairs = pairs.join(items.select("item_id", *carry), "item_id").select(*found, *carry)
    return pairs.withColumnRenamed("keyword_lower", "keyword")


def keyword_hits(items: DataFrame, keywords: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(keyword, item_id, *carry), once for each lower-cased keyword that an item of :func:`prepared_items` contains."""
    return match_pairs(items, keywords_as_codes(keywords), carry).withColumnRenamed("code", "keyword")


def keywords_as_codes(keywords: DataFrame) -> DataFrame:
    """Each lower-cased keyword once, as a code of its own: what matches it is found once for all codes that share it."""
    words = keywords.select(F.lower("keyword").alias("keyword")).distinct()
    return words.withColumn("code", F.col("keyword"))


def for_codes(found: DataFrame, keywords: DataFrame, without: str = "earlier") -> DataFrame:
    """Rows found for a ``keyword``, for each code that has it and none of the keywords in the array ``without``.

    With the keywords that come before the row's own in that array, a code gets
    one row of all those that its keywords find, and no pairs need comparing.
    """
    return (found.join(broadcast_if_small(keyword_owners(keywords)), "keyword").where(~F.arrays_overlap(without, "words"))
            .drop("words", without))


def keyword_owners(keywords: DataFrame) -> DataFrame:
    """(code, keyword, words): each code's lower-cased keywords, with all ``words`` of the code beside each."""
    lowered = keywords.where("keyword <> ''").select("code", F.lower("keyword").alias("keyword")).distinct()
    return lowered.withColumn("words", F.collect_set("keyword").over(Window.partitionBy("code")))


def by_keyword(sets: DataFrame, *carry: str) -> DataFrame:
    """A row for each keyword of the array ``found``, with those before it as ``earlier`` and all others as ``others``."""
    parts = F.transform("found", lambda k, i: F.struct(
        k.alias("keyword"), F.slice("found", F.lit(1), i).alias("earlier"), F.array_remove("found", k).alias("others")))
    return sets.select(*carry, F.inline(parts))


def item_keywords(items: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per item with a match: ``found``, its lower-cased keywords in order."""
    hits = keyword_hits(prepared_items(items), keywords)
    return hits.groupBy("item_id").agg(F.array_sort(F.collect_set("keyword")).alias("found"))


def match_news(items: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each (code, item_id) with at least one matching keyword, once."""
    found = by_keyword(item_keywords(items, keywords), "item_id").drop("others")
    return for_codes(found, keywords).select("code", "item_id")


def keyword_audit(items: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per code and lower-cased keyword: items it finds, items only it finds for the code, and codes that have it.

    Keywords that find nothing are kept with zeros.
    """
    lowered = keywords.where("keyword <> ''").select("code", F.lower("keyword").alias("keyword")).distinct()
    # Items with the same keywords count alike, so codes meet each such set once.
    sets = saved(item_keywords(items, keywords).groupBy("found").agg(F.count(F.lit(1)).alias("n")), "keyword-sets")
    found = by_keyword(sets, "n").drop("earlier")
    counts = found.groupBy("keyword").agg(F.sum("n").alias("items"))
    alone = for_codes(found, keywords, without="others").groupBy("code", "keyword").agg(F.sum("n").alias("only_items"))
    owners = lowered.groupBy("keyword").agg(F.count(F.lit(1)).alias("codes"))
    return (lowered.join(counts, "keyword", "left").join(alone, ["code", "keyword"], "left").join(owners, "keyword")
            .fillna(0, ["items", "only_items"]).select("code", "keyword", "items", "only_items", "codes"))


def news_subjects(items: DataFrame, keywords: DataFrame) -> DataFrame:
    """The codes that each item is about, without those that another code's match explains better.

    A code is dropped for an item if another code matches it by all the same
    lower-cased keywords and more.  ``matched`` counts the keywords by which the
    code matches, ``candidates`` the codes before any is dropped.

    This depends on nothing but the keywords in the item, so it is worked out
    once for all items with the same ones.  A set of keywords that no code
    exceeds belongs to all codes that have them, whatever the item.
    """
    found = saved(item_keywords(items, keywords), "item-keywords")
    owners = broadcast_if_small(keyword_owners(keywords))
    # One shuffle by set serves all groupings.
    sets = found.select("found").distinct().repartition("found")
    matches = (by_keyword(sets, "found").join(owners, "keyword").where(~F.arrays_overlap("earlier", "words"))
               .groupBy("found", F.array_intersect("found", "words").alias("words")).agg(F.count(F.lit(1)).alias("codes")))
    by_set = matches.groupBy("found").agg(F.collect_list("words").alias("sets"), F.sum("codes").alias("candidates"))
    explained = lambda s: F.exists("sets", lambda o: (F.size(o) > F.size(s)) & (F.size(F.array_except(s, o)) == 0))
    kept = saved(by_set.select("found", "candidates", F.explode(F.filter("sets", lambda s: ~explained(s))).alias("matched")), "subjects")
    named = (kept.select("matched").distinct().withColumn("keyword", F.col("matched")[0]).join(owners, "keyword")
             .where(F.size(F.array_except("matched", "words")) == 0).select("matched", "code"))
    return (found.join(kept, "found").join(broadcast_if_small(named), "matched")
            .select("item_id", "code", F.size("matched").cast("long").alias("matched"), "candidates"))


def codes_with_news(items: DataFrame, keywords: DataFrame) -> DataFrame:
    """The codes that any item matches."""
    told = keyword_hits(prepared_items(items), keywords).select("keyword").distinct()
    return keyword_owners(keywords).join(told, "keyword", "left_semi").select("code").distinct()


def period_news(items: DataFrame, keywords: DataFrame, periods: DataFrame, k: int = 5) -> DataFrame:
    """:func:`news_of_periods` of the items that match.

    A period has whole days, so its newest stories are among the newest of each
    keyword and day.  Codes get no other titles, and stories are only counted.
    """
    found = keyword_news(saved(brief_tellings(items, keywords), "stories")).where("published_at IS NOT NULL")
    newest = newest_tellings(found.withColumn("day", F.to_date("published_at")), k, ["keyword", "day"])
    titles = prepared_items(items).select("item_id", "title")
    return news_of_periods(for_codes(found.select("keyword", "earlier", "published_at"), keywords), periods, k,
                           for_codes(newest.join(titles, "item_id"), keywords))


def news_of_periods(found: DataFrame, periods: DataFrame, k: int = 5, newest: DataFrame | None = None) -> DataFrame:
    """Per code and month of ``periods``: the number of its stories in the period and the titles of the k newest.

    ``found`` is :func:`company_news_unranked`.  Where ``newest`` is given, it has
    the rows that can be among the k newest, and ``found`` needs no titles.  A
    period has code, month and the dates ``since`` (left out) and ``until``;
    those of a code do not overlap.
    Both sides are joined on code and calendar month, so a code with much news
    is not compared with all its periods.
    """
    touched = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    reach = periods.select("code", "month", "since", "until", F.explode(touched).alias("published_month"))
    reach = broadcast_if_small(reach)
    day = F.to_date("published_at")

    def told(rows: DataFrame) -> DataFrame:
        dated = rows.withColumn("published_month", F.trunc(day, "month")).join(reach, ["code", "published_month"])
        return dated.where((day > F.col("since")) & (day <= F.col("until")))

    period = ["code", "month"]
    place = F.row_number().over(Window.partitionBy(*period).orderBy(*newest_first()))
    top = (told(found if newest is None else newest).select(*period, "title", "published_at", *ARRIVAL_ORDER)
           .withColumn("place", place).where(F.col("place") <= k).groupBy(*period)
           .agg(F.array_sort(F.collect_list(F.struct("place", "title"))).alias("top")))
    counts = told(found).groupBy(*period).agg(F.count(F.lit(1)).alias("stories"))
    return counts.join(top, period).select(*period, "stories", F.col("top.title").alias("headlines"))


def first_copies(pairs: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Earliest arrival per ``keys`` by (fetched_at, feed_pos, item_pos, item_id).

    A min over a struct aggregates partially before the shuffle, so a key with
    very many copies costs one row per map task.  Long texts such as the
    summary travel only when asked for in ``extra``.
    """
    fields = ARRIVAL_ORDER + ["published_raw", "source"] + list(extra or [])
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("first")
    grouped = pairs.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(*keys, *[F.col(f"first.{c}").alias(c) for c in fields], "copies")


def newest_first(published_at: Column | str = "published_at") -> list[Column]:
    p = F.col(published_at) if isinstance(published_at, str) else published_at
    return [p.desc_nulls_last()] + [F.col(c).asc() for c in ARRIVAL_ORDER]


def company_news(items: DataFrame, keywords: DataFrame, slice_rows: int = 1_000_000) -> DataFrame:
    """Per code, matched items de-duplicated by exact trimmed (title, link) and
    ranked newest first (NULL times last, then arrival order).

    That order is the same for all codes.  So the stories are cut into slices of
    it, of about ``slice_rows`` result rows, before codes come in; a slice numbers
    its rows per code, starting from the code's rows in the slices before it.
    The result's rows are never shuffled, however many codes share a story.
    """
    stories = saved(story_tellings(items, keywords), "stories")
    found = keyword_news(stories).drop("settled")
    shared = keyword_owners(keywords).groupBy("keyword").agg(F.count(F.lit(1)).alias("codes"))
    rows = found.groupBy("keyword").count().join(shared, "keyword").agg(F.sum(F.col("count") * F.col("codes"))).first()[0] or 0
    slices = max(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // slice_rows))
    sliced = saved(found.repartitionByRange(slices, *newest_first()).withColumn("slice", F.spark_partition_id()), "slices")
    counts = for_codes(sliced.select("slice", "keyword", "earlier"), keywords).groupBy("code", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("code").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("code", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # Each code's start is the first row of its slice, and every other row counts one more.
    told = for_codes(sliced.repartition(slices, "slice"), keywords).drop("keyword")
    both = told.unionByName(starts.repartition(slices, "slice"), allowMissingColumns=True)
    place = Window.partitionBy("slice", "code").orderBy(F.desc_nulls_last("start"), *newest_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = both.withColumn("rank", F.sum(F.coalesce("start", F.lit(1))).over(place))
    return ranked.where("start IS NULL").drop("start", "slice")


def story_tellings(items: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per distinct (title, link) with a match: ``tellings``, the first item with each keyword, in order of arrival."""
    hits = keyword_hits(prepared_items(items), keywords, ["title", "link", *ARRIVAL_ORDER[:-1], "published_raw", "source"])
    firsts = first_copies(hits, ["title", "link", "keyword"])
    telling = F.struct(F.struct(*ARRIVAL_ORDER, "published_raw", "source").alias("item"), "keyword")
    return firsts.groupBy("title", "link").agg(F.array_sort(F.collect_list(telling)).alias("tellings"))


def brief_tellings(items: DataFrame, keywords: DataFrame) -> DataFrame:
    """:func:`story_tellings` without texts: ``story`` stands for (title, link), and an item has only what orders news.

    Each match is shuffled, so this takes much less disk where only few items are shown in the end.
    """
    named = F.concat(F.length("title").cast("string"), F.lit(" "), "title", F.coalesce(F.concat(F.lit(" "), "link"), F.lit("")))
    prepared = (prepared_items(items).withColumn("story", F.substring(F.unhex(F.sha2(named, 256)), 1, 16))
                .withColumn("published_at", parse_published(F.col("published_raw"))))
    hits = keyword_hits(prepared, keywords, ["story", *ARRIVAL_ORDER[:-1], "published_at"])
    firsts = hits.groupBy("story", "keyword").agg(F.min(F.struct(*ARRIVAL_ORDER, "published_at")).alias("item"))
    return firsts.groupBy("story").agg(F.array_sort(F.collect_list(F.struct("item", "keyword"))).alias("tellings"))


def keyword_news(stories: DataFrame) -> DataFrame:
    """The tellings of :func:`story_tellings` or :func:`brief_tellings` as rows, with the keywords ``earlier`` in their story.

    A code's copy of a story is the telling whose keyword it has while it has no
    earlier one.  ``settled`` tellings are the story's first item, which all
    codes with the keyword get.
    """
    placed = F.transform("tellings", lambda t, i: F.struct(
        t["item"].alias("item"), t["keyword"].alias("keyword"), F.slice(F.col("tellings.keyword"), F.lit(1), i).alias("earlier"),
        (t["item"] == F.col("tellings")[0]["item"]).alias("settled")))
    story = [c for c in stories.columns if c != "tellings"]
    rows = stories.select(*story, F.inline(placed)).select(*story, "item.*", "keyword", "earlier", "settled")
    return rows if "published_at" in rows.columns else rows.withColumn("published_at", parse_published(F.col("published_raw")))


def company_news_unranked(items: DataFrame, keywords: DataFrame, with_summary: bool = False) -> DataFrame:
    """Matched first copies per (code, title, link) with their parsed publication time."""
    return for_codes(news_by_keyword(items, keywords, with_summary), keywords)


def news_by_keyword(items: DataFrame, keywords: DataFrame, with_summary: bool = False) -> DataFrame:
    """What :func:`company_news_unranked` gives to codes: the rows of each keyword, with the keywords ``earlier`` in their story.

    With ``with_summary`` the trimmed summary of each first copy is joined back
    by item_id after de-duplication, so long texts never go through its sort.
    """
    found = keyword_news(story_tellings(items, keywords)).drop("settled")
    if with_summary:
        found = found.join(prepared_items(items).select("item_id", "summary"), "item_id")
    return found


def newest_tellings(found: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """The rows of :func:`keyword_news` that can be among the k newest of a code, for each value of ``keys``.

    ``keys`` are the keyword and, if wanted, more columns.  Where k settled
    tellings of a keyword are newer than another of its tellings, they are so
    for every code with the keyword.  ``row_number() <= k`` is planned as a group
    limit that keeps only k rows per keyword in each task before the shuffle, so
    a common keyword stays cheap.
    """
    age = F.struct(F.col("published_at").isNull().alias("undated"), (-F.unix_micros("published_at")).alias("age"), *ARRIVAL_ORDER)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first()))
    top = saved(found.where("settled").withColumn("place", place).where(F.col("place") <= k), "newest-tellings")
    last = top.where(F.col("place") == k).select(*keys, age.alias("last"))
    others = found.where("NOT settled").join(broadcast_if_small(last), keys, "left").where(F.col("last").isNull() | (age < F.col("last")))
    return top.drop("place", "settled").unionByName(others.drop("last", "settled"))


def top_news(items: DataFrame, keywords: DataFrame, k: int = 25) -> DataFrame:
    """The k newest distinct matched items per code, chosen among the newest of each of its keywords."""
    found = keyword_news(saved(brief_tellings(items, keywords), "stories"))
    firsts = for_codes(newest_tellings(found, k, ["keyword"]), keywords)
    w = Window.partitionBy("code").orderBy(*newest_first())
    ranked = firsts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select("code", "rank", "item_id", "published_at")


def dedupe_news(items: DataFrame) -> DataFrame:
    """First arrival of each exact trimmed (title, link) among all items, with its copies."""
    prepared = prepared_items(items).select("title", "link", *ARRIVAL_ORDER, "published_raw", "source")
    firsts = first_copies(prepared, ["title", "link"])
    return firsts.select("title", "link", "item_id", "copies")


def order_news(items: DataFrame) -> DataFrame:
    """Newest-first rank of every item, ties in arrival order; no single-task sort."""
    dated = items.select(*ARRIVAL_ORDER, parse_published(F.col("published_raw")).alias("published_at"))
    ranked = rank_rows(dated, newest_first())
    return ranked.select("item_id", "published_at", "rank")


def news_digest(items: DataFrame) -> DataFrame:
    """Reader-facing line per item: title or a placeholder, link and byline."""
    title = utrim(F.col("title"))
    headline = F.when(F.coalesce(title, F.lit("")) == "", F.lit(NO_TITLE)).otherwise(title)
    byline = F.concat(F.coalesce(F.col("source"), F.lit("")), F.lit(" • "),
                      F.coalesce(F.col("published_raw"), F.lit("")))
    return items.select("item_id", headline.alias("headline"), F.coalesce(F.col("link"), F.lit("")).alias("link"),
                        byline.alias("byline"))


def select_sources(items: DataFrame, feed_sources: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Items of the chosen feeds; no labels chosen means every feed."""
    if not labels:
        return items
    chosen = feed_sources.where(F.col("label").isin(labels)).select("feed_url").distinct()
    return items.join(broadcast_if_small(chosen), "feed_url", "left_semi")


def feed_health(items: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Per registered feed: items, distinct non-empty links, empty titles, unreadable dates, last fetch."""
    stats = items.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(F.when(F.col("link") != "", F.col("link"))).alias("distinct_links"),
        F.sum((F.coalesce(utrim(F.col("title")), F.lit("")) == "").cast("bigint")).alias("empty_titles"),
        F.sum(parse_published(F.col("published_raw")).isNull().cast("bigint")).alias("bad_dates"),
        F.max("fetched_at").alias("last_fetch"))
    joined = feed_sources.join(stats, "feed_url", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("label", "feed_url", F.coalesce("items", zero).alias("items"),
                         F.coalesce("distinct_links", zero).alias("distinct_links"),
                         F.coalesce("empty_titles", zero).alias("empty_titles"),
                         F.coalesce("bad_dates", zero).alias("bad_dates"), "last_fetch")


def approx_news_reach(items: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-empty links per feed and month of fetch, exact item counts.

    DataSketches HLL sketches merge across tasks, so a large feed is never
    held whole.  Small sets are kept as lists of hash coupons, which makes the
    estimate practically exact below a few thousand links; above, the relative
    error is about 1.04 / sqrt(2 ** lg_k).
    """
    month = F.trunc(F.col("fetched_at"), "month")
    sketched = items.groupBy("feed_url", month.alias("month")).agg(
        F.hll_sketch_agg(F.when(F.col("link") != "", F.col("link")), lg_k).alias("sketch"),
        F.count(F.lit(1)).alias("items"))
    return sketched.select("feed_url", "month", F.hll_sketch_estimate("sketch").alias("links"), "items")


def lookup_company(holdings: DataFrame, companies: DataFrame) -> DataFrame:
    """Company name for every code in holdings; codes without a name are kept."""
    codes = holdings.select("code").distinct()
    names = current_companies(companies).select("code", "company_name")
    return codes.join(broadcast_if_small(names), "code", "left")


def search_queries(companies: DataFrame) -> DataFrame:
    """Per company: 'code name', its form-encoded URL query and a quoted OR form."""
    cur = current_companies(companies)
    query = F.when(F.col("company_name").isNull(), F.col("code")).otherwise(
        F.concat_ws(" ", F.col("code"), F.col("company_name")))
    encoded = F.replace(F.replace(F.url_encode(query), F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))
    or_form = F.when(F.col("company_name").isNull(), F.concat(F.lit('"'), F.col("code"), F.lit('"'))).otherwise(
        F.concat(F.lit('"'), F.col("code"), F.lit('" OR "'), F.col("company_name"), F.lit('"')))
    return cur.select("code", query.alias("query"), encoded.alias("encoded"), or_form.alias("or_form"))


def news_mentions_monthly(items: DataFrame, keywords: DataFrame, monthly_foreign_change: DataFrame) -> DataFrame:
    """Per code and month of fetch: distinct matched stories next to the foreign change.

    ``monthly_foreign_change`` has (code, month, foreign_change).
    """
    month = F.trunc("fetched_at", "month").alias("month")
    told = (keyword_hits(prepared_items(items), keywords, ["title", "link", "fetched_at"]).groupBy("title", "link", month)
            .agg(F.array_sort(F.collect_set("keyword")).alias("found")))
    # Stories with the same keywords count alike, so codes meet each such set once a month.
    sets = told.groupBy("month", "found").agg(F.count(F.lit(1)).alias("n"))
    stories = for_codes(by_keyword(sets, "month", "n").drop("others"), keywords).groupBy("code", "month").agg(F.sum("n").alias("stories"))
    return stories.join(monthly_foreign_change, ["code", "month"], "left").select(
        "code", "month", "stories", "foreign_change")
