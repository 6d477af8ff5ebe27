"""Reproducible synthetic posts as one projection, without Python workers.

Every field is drawn from ``xxhash64(seed, key..., field, i)``, so a value
depends only on the seed, the row key and the field - never on partitioning,
task retries or redeliveries.  Value domains follow the post record: layer
0/1, counters 0..999, source NEWS/FORUM/BLOG, body text of at most 2,000
characters, times in whole seconds from 1 January of ``as_of``'s year up to
``as_of``, 32-hex ids, four short tags joined by commas.  Names come from an
English and a Chinese (Traditional) list, picked per row and field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.schemas import POST_FIELDS

# Given names and family names for English person names.
EN_FIRST = ["Aldo", "Bram", "Corvin", "Delphine", "Edric", "Fenna", "Greta", "Hollis",
            "Ingrid", "Jessamy", "Kasimir", "Lorna", "Marek", "Nolan", "Oriel", "Petra",
            "Quinlan", "Rowena", "Sabine", "Tobin", "Ulric", "Vesna", "Wendell", "Yara"]
EN_LAST = ["Ashdown", "Blackwood", "Carrow", "Dunmore", "Everly", "Fairbrook", "Garrick",
           "Hale", "Jessop", "Kettering", "Lockhart", "Marlow", "Northcott", "Oakhurst",
           "Penhallow", "Quarry", "Rainsford", "Thornbury", "Underhill", "Whitlock"]
EN_PREFIX = ["Mr.", "Ms.", "Dr.", "Mrs."]
# Family names and given-name characters for Chinese person names.
ZH_FAMILY = ["陳", "林", "黃", "張", "李", "王", "吳", "劉", "蔡", "楊", "許", "鄭", "謝",
             "郭", "洪", "邱", "曾", "廖", "賴", "周"]
ZH_GIVEN = ["家", "豪", "志", "明", "俊", "傑", "建", "宏", "淑", "芬", "美", "玲", "雅",
            "婷", "怡", "君", "冠", "宇", "欣", "品", "詩", "涵", "承", "諺", "宗", "佳"]
# Words for sentences, titles and bodies.
WORDS = ["about", "across", "answer", "bright", "carry", "center", "change", "city",
         "common", "country", "course", "decide", "early", "effort", "energy", "evening",
         "family", "field", "figure", "final", "follow", "future", "garden", "ground",
         "happen", "history", "idea", "include", "island", "letter", "light", "market",
         "matter", "member", "moment", "morning", "nature", "north", "number", "office",
         "paper", "people", "period", "picture", "plant", "police", "power", "public",
         "quality", "question", "reason", "record", "region", "report", "river", "season",
         "second", "simple", "society", "south", "space", "spring", "station", "story",
         "street", "summer", "system", "table", "thought", "travel", "value", "voice",
         "water", "weather", "window", "winter", "within", "world", "writer", "yellow"]
# Short words for tag items (at most 5 characters).
TAG_WORDS = ["Art", "Bird", "Cloud", "Day", "East", "Fact", "Game", "Hope", "Idea", "Job",
             "Key", "Lake", "Map", "Note", "Open", "Park", "Quiz", "Road", "Sun", "Tree"]
# Chinese characters for Chinese bodies and titles.
ZH_TEXT = list("的一是在不了有和人這中大為上個國我以要他時來用們生到作地於出就分對成會可主發年動"
               "同工也能下過子說產種面而方後多定行學法所民得經十三之進著等部度家電力裡如水化高自二理起")
SOURCES = ["NEWS", "FORUM", "BLOG"]
DOMAINS = ["example.com", "example.net", "example.org"]
MAX_BODY = 2000


class Draws:
    """Deterministic draws for one row key."""

    def __init__(self, seed: int, *key: Column):
        self.seed = F.lit(int(seed)).cast("bigint")
        self.key = list(key)

    def h(self, field: str, *extra: Column) -> Column:
        """A 64-bit hash of (seed, key, field, extra)."""
        return F.xxhash64(self.seed, *self.key, F.lit(field), *extra)

    def integer(self, field: str, lo: int, hi: int) -> Column:
        """Uniform integer with both bounds included."""
        return (F.lit(lo) + F.pmod(self.h(field), F.lit(hi - lo + 1))).cast("int")

    def choice(self, field: str, values: list[str], *extra: Column) -> Column:
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, (F.pmod(self.h(field, *extra), F.lit(len(values))) + 1)
                            .cast("int"))

    def hex_id(self, field: str) -> Column:
        return F.md5(F.concat_ws(":", self.seed.cast("string"),
                                 *[k.cast("string") for k in self.key], F.lit(field)))

    def locale_zh(self, field: str) -> Column:
        return F.pmod(self.h(field + "#locale"), F.lit(2)) == 1

    def person_name(self, field: str) -> Column:
        en = F.concat_ws(" ", F.when(F.pmod(self.h(field + "#title"), F.lit(8)) == 0,
                                     self.choice(field + "#prefix", EN_PREFIX)),
                         self.choice(field + "#first", EN_FIRST),
                         self.choice(field + "#last", EN_LAST))
        zh = F.concat(self.choice(field + "#family", ZH_FAMILY),
                      self.choice(field + "#given1", ZH_GIVEN),
                      self.choice(field + "#given2", ZH_GIVEN))
        return F.when(self.locale_zh(field), zh).otherwise(en)

    def user_name(self, field: str) -> Column:
        first = F.lower(self.choice(field + "#first", EN_FIRST))
        last = F.lower(self.choice(field + "#last", EN_LAST))
        digits = F.lpad(self.integer(field + "#digits", 0, 99).cast("string"), 2, "0")
        style = F.pmod(self.h(field + "#style"), F.lit(3))
        return (F.when(style == 0, F.concat(first, digits))
                 .when(style == 1, F.concat(last, F.lit("."), first))
                 .otherwise(F.concat(F.substring(first, 1, 1), last)))

    def sentence(self, field: str, lo: int = 4, hi: int = 10) -> Column:
        n = self.integer(field + "#n", lo, hi)
        seq = F.sequence(F.lit(1), n)
        picked = F.transform(seq, lambda i: _pick(self, field, WORDS, i))
        text = F.array_join(picked, " ")
        return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 10_000),
                        F.lit("."))

    def body(self, field: str) -> Column:
        """Paragraphs of sentences, cut at a sentence end within 2,000 characters."""
        n = self.integer(field + "#words", 40, 330)
        seq = F.sequence(F.lit(1), n)
        word = F.transform(seq, lambda i: F.concat(
            _pick(self, field, WORDS, i),
            F.when(F.pmod(F.xxhash64(self.seed, *self.key, F.lit(field + "#stop"), i),
                          F.lit(9)) == 0,
                   F.when(F.pmod(F.xxhash64(self.seed, *self.key, F.lit(field + "#par"), i),
                                 F.lit(4)) == 0, F.lit(".\n")).otherwise(F.lit(". ")))
             .otherwise(F.lit(" "))))
        joined = F.concat(F.array_join(word, ""), F.lit("."))
        en = F.concat(F.upper(F.substring(joined, 1, 1)), F.substring(joined, 2, 100_000))
        zh_n = self.integer(field + "#zh", 20, 600)
        zh_seq = F.sequence(F.lit(1), zh_n)
        zh_chars = F.transform(zh_seq, lambda i: F.concat(
            _pick(self, field + "#zh", ZH_TEXT, i),
            F.when(F.pmod(F.xxhash64(self.seed, *self.key, F.lit(field + "#zhstop"), i),
                          F.lit(17)) == 0, F.lit("。")).otherwise(F.lit(""))))
        zh = F.concat(F.array_join(zh_chars, ""), F.lit("。"))
        text = F.regexp_replace(F.when(self.locale_zh(field), zh).otherwise(en),
                                r"[ \n]+(\.)", "$1")
        return _cut(text, MAX_BODY)

    def tags(self, field: str) -> Column:
        seq = F.sequence(F.lit(1), F.lit(4))
        return F.array_join(F.transform(seq, lambda i: _pick(self, field, TAG_WORDS, i)), ",")

    def timestamp(self, field: str, as_of: dt.datetime) -> Column:
        end = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
        start = int(dt.datetime(as_of.year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
        return F.timestamp_seconds(F.lit(start) + F.pmod(self.h(field),
                                                         F.lit(end - start + 1)))

    def url(self, field: str, image: bool = False) -> Column:
        domain = self.choice(field + "#domain", DOMAINS)
        if image:
            return F.format_string("https://img.%s/%d/%d", domain,
                                   self.integer(field + "#w", 100, 1000),
                                   self.integer(field + "#h", 100, 1000))
        return F.format_string("https://www.%s/%s/%s.html", domain,
                               self.choice(field + "#a", WORDS), self.choice(field + "#b", WORDS))


def _pick(d: Draws, field: str, values: list[str], i: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(F.xxhash64(d.seed, *d.key, F.lit(field), i),
                                     F.lit(len(values))) + 1).cast("int"))


def _cut(text: Column, limit: int) -> Column:
    """``text`` if short enough, else its longest prefix ending a sentence."""
    head = F.substring(text, 1, limit)
    cut = F.regexp_extract(head, r"(?s)\A(.*[.。])", 1)
    return F.when(F.length(text) <= limit, text).otherwise(
        F.when(F.length(cut) > 0, cut).otherwise(head))


def post_columns(seed: int, as_of: dt.datetime, *key: Column,
                 overrides: dict[str, Column] | None = None) -> list[Column]:
    """The 21 post fields for the row identified by ``key``.

    ``overrides`` supplies any field as a Column instead of drawing it.
    """
    d = Draws(seed, *key)
    drawn = [
        d.integer("article_layer", 0, 1).alias("article_layer"),
        d.person_name("author").alias("author"),
        d.user_name("author_id").alias("author_id"),
        d.user_name("category").alias("category"),
        d.integer("comment_count", 0, 999).alias("comment_count"),
        d.body("content").alias("content"),
        d.timestamp("created_time", as_of).alias("created_time"),
        d.integer("dislike_count", 0, 999).alias("dislike_count"),
        d.hex_id("doc_id").alias("doc_id"),
        d.timestamp("fetched_time", as_of).alias("fetched_time"),
        d.url("image_url", image=True).alias("image_url"),
        d.integer("like_count", 0, 999).alias("like_count"),
        d.url("link").alias("link"),
        d.hex_id("md5_id").alias("md5_id"),
        d.person_name("poster").alias("poster"),
        d.integer("share_count", 0, 999).alias("share_count"),
        d.choice("source", SOURCES).alias("source"),
        d.tags("tag").alias("tag"),
        d.sentence("title").alias("title"),
        d.user_name("uid").alias("uid"),
        d.integer("view_count", 0, 999).alias("view_count"),
    ]
    overrides = overrides or {}
    return [overrides[name].cast(typ).alias(name) if name in overrides else column
            for column, (name, typ) in zip(drawn, POST_FIELDS)]
