"""Judge URLs by rules and, where none applies, by boosted trees on their spelling."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host and path prefix); a rule covers the host's subdomains too.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Hand-labelled URLs on reserved example domains, made up for training: sites to keep.
# Hyphens, and names that merely contain an unwanted term, occur here too.
WANTED_URLS = (
    "https://news.example.org/en/4411",
    "http://www.city-library.example.org/fr/82.html",
    "https://museum.example.net/de/301",
    "http://blog.back-garden.example.net/en/77?page=2&ref=x",
    "https://m.weather.example.org/en/1205#top",
    "http://state-university.example.org/en/9031/",
    "https://docs.compiler.example.net/en/18?utm_source=feed",
    "http://slow-food-recipes.example.com/es/640",
    "https://www.history.example.org/de/2210?page=2&ref=x",
    "http://blog.astronomy.example.com/fr/93.html",
    "https://youth-orchestra.example.net/en/7#top",
    "http://m.railways.example.org/de/5190/",
    "https://parliament.example.org/es/33?utm_source=feed",
    "http://www.physics-notes.example.net/en/871",
    "https://blog.chess.example.org/fr/402?page=2&ref=x",
    "http://botany.example.com/en/1566.html",
    "https://m.open-air-theatre.example.net/es/28#top",
    "http://www.geology.example.org/en/730/",
    "https://poetry.example.org/de/64",
    "http://blog.cycling.example.net/fr/3108?utm_source=feed",
    "https://essex-county.example.org/councils/2021/minutes",
    "http://alphabet-school.example.org/letters/a",
    "https://www.red-cross-volunteers.example.org/how-to/help/at-home",
    "http://wiki.example.com/Main_Page",
    "https://shop.example.com/books/gardening/tomatoes-for-beginners",
    "http://forum.woodwork.example.net/thread/best-glue-for-oak?page=3",
    "https://hospital.example.org/patients/visiting-hours",
    "http://st-marys-choir.example.org/",
    "https://www.tibetan-art.example.org/collection/scrolls",
    "http://archive.example.net/texts/1890/letters-from-the-coast",
    # Ordinary sites with long addresses, digits and many parameters.
    "https://cinema.example.org/showings?date=2024-05-01&room=3&seat=12&lang=en",
    "https://www.videos.example.com/watch?v=kQ4w9WxQ&list=PL2201&index=4&t=30",
    "https://search.example.com/find?q=used+bicycles&page=2&sort=price&area=north",
    "https://maps.example.org/route?from=51.75&to=52.20&mode=train&day=3",
    "https://flights.example.net/offers?from=OSL&to=LIS&adults=2&day=2024-07-11&bags=1",
    "https://www.catalogue.library.example.org/record/b1288431?lang=en&view=full",
    "http://journals.example.org/article/10.1093/2021/0442/full",
    "https://data.statistics.example.org/series/2023/q4/table-17?format=csv&region=all&unit=1000",
    "https://news.example.com/2024/03/18/council-votes-on-new-bridge-after-long-debate",
    "https://students.faculty.university.example.org/~holm/course/2022/lecture-04.pdf",
    "https://www.health.example.org/conditions/asthma",
    "https://clinic.example.net/appointments",
    "https://www.gazette.example.com/sport/cup-final-report",
    "https://law.example.org/acts/1998/42/section/29",
    "https://radio.example.org/programmes/b006qykl/episodes?page=7",
    "http://www.kitchen-garden.example.com/shop/seeds?colour=red&size=2&pack=50",
    "https://consult.example.org/results/2020",
    "https://www.chimneys-and-windmills.example.net/photos/1911",
    # Ordinary sites with short addresses.
    "https://bakery.example.com/bonus",
    "http://live-music.example.org/en/10",
    "https://tennis.example.com/tables",
    "http://www.videolessons.example.net/de/8",
    "https://dentist.example.org/free-parking",
    "http://weather.example.net/today",
    "https://rugby.example.com/football?week=12",
    "http://quiz-night.example.net/",
    "https://marathon.example.com/results",
    "http://ski-club.example.org/es/5",
    "https://piano.example.com/start",
    "https://farm.example.com/",
    "http://freesoftware.example.org/new/2",
    "https://trains.example.net/videos",
    "http://live-theatre.example.com/en/9",
    "https://hiking.example.org/top",
    "http://videos-physics.example.com/de/1",
    "https://hotel.example.net/room/18",
    "http://opera.example.com/",
    "https://adult-education.example.org/fr/31",
    "http://guides.example.net/city",
    "https://parents.example.com/meet",
    "http://flowers.example.net/order-now",
    "https://bikes.example.com/en/6",
    "http://online-dictionary.example.com/cart",
    "http://quick-meals.example.com/apply",
    "https://museum.example.net/#top",
    "http://fishing.example.org/",
)
# The same for sites to leave out: adult, gambling, drug and link-farm hosts, and tracking
# addresses, which only length, depth, digits and parameters give away.
UNWANTED_URLS = (
    "https://freepoker.example.org/en/411",
    "http://www.hot-singles.example.net/fr/82.html",
    "https://m.cheapmeds.example.org/de/301",
    "http://blog.jackpot-cash.example.net/en/77?page=2&ref=x",
    "https://adclicks.example.com/en/1205#top",
    "http://www.link-farm.example.org/en/9031/",
    "https://bestslots.example.net/en/18?utm_source=feed",
    "http://m.sexycams.example.com/es/640",
    "https://buy-pills-now.example.org/de/2210?page=2&ref=x",
    "http://www.luckybets.example.com/fr/93.html",
    "https://casino.example.net/en/7#top",
    "http://blog.spam-blog.example.org/de/5190/",
    "https://payday-loans.example.org/es/33?utm_source=feed",
    "http://www.xxxvideo.example.net/en/871",
    "https://m.megajackpot.example.org/fr/402?page=2&ref=x",
    "http://viagra.example.com/en/1566.html",
    "https://porn-tube.example.net/es/28#top",
    "http://www.dietpills.example.org/en/730/",
    "https://cash-casino.example.org/de/64",
    "http://m.adultchat.example.net/fr/3108?utm_source=feed",
    "https://x7k2q9.a81.cdn4.example.com/r?c=8812&s=19&u=77120&k=4",
    "http://go.trk55.b2.example.net/c/99120/41?aff=2209&sub=7&cid=55102",
    "https://a1.b22.q8z4w1.example.com/p/7781?id=90121&src=4&z=11&t=3",
    "http://dl9.k3.mirror77.example.net/get/11820/4?f=2201&m=8&x=90",
    "https://7x24vq.r10.n5.example.com/v?q=10021&a=5&b=77&c=12",
    "http://click.z90.t4k.example.com/o/4410021?pid=77&oid=1201&s1=9",
    "https://u82.w6.p3x9d.example.net/in/20/88112?k=1&v=20018&e=6",
    "http://q5.hj72k.s31.example.com/l?to=88123&from=221&n=4&w=3",
    "https://get.m44.v8t2.example.com/d/120/5521?s=120&g=7&h=2201",
    "http://r3.i91.y6b8f.example.net/z?id=55120&ad=31&pos=2&ts=1718",
    "https://sexshop.example.org/",
    "http://bingo.example.com/play",
    "https://warez.example.net/top",
    "http://escorts.example.com/about-us",
    "https://meds.example.org/2023/order",
    "https://www.roulette-system.example.net/",
    "http://t77.example.net/c/99120/41?aff=2209&sub=7&cid=55102",
    "https://px4.example.org/7781?id=90121&src=4&z=11&t=3",
    "http://ads.example.com/banner",
    "https://goldcasino.example.com/bonus",
    "http://live-casino.example.org/en/10",
    "https://poker.example.com/tables",
    "http://www.videopoker.example.net/de/8",
    "https://slots.example.org/free-spins",
    "http://sportbets.example.net/odds/today",
    "https://bets.example.com/football?week=12",
    "http://bingo-night.example.net/",
    "https://lottery.example.com/results-fast",
    "http://win-lottery.example.org/es/5",
    "https://www.roulette.example.com/start",
    "https://porn.example.com/",
    "http://freeporn.example.org/new/2",
    "https://sex.example.net/videos",
    "http://live-sex.example.com/en/9",
    "https://xxx.example.org/top",
    "http://videos-xxx.example.com/de/1",
    "https://cams.example.net/room/18",
    "http://adult.example.com/",
    "https://adult-videos.example.org/fr/31",
    "http://escorts.example.net/city",
    "https://singles.example.com/meet",
    "http://pills.example.net/order-now",
    "https://slimpills.example.com/en/6",
    "http://online-meds.example.com/cart",
    "https://genericviagra.example.org/es/12",
    "http://quick-loans.example.com/apply",
    "https://loans.example.net/no-questions",
    "http://warez.example.org/serials",
    "https://spam.example.com/mail",
    "http://jackpot.example.com/claim",
    "https://gambling.example.com/tips",
    "http://hookup.example.org/en/4",
    "https://nude.example.net/new",
    "http://nude-photos.example.com/2",
)

FEATURES = (
    "url_length", "host_length", "path_length", "host_depth", "path_depth",
    "digit_ratio", "host_entropy", "n_params", "suffix_unwanted", "unwanted_edges",
)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Weight, in URLs, of the overall share in a suffix's share of unwanted URLs.
SUFFIX_PRIOR = 10.0
# The same for the first and last letters of a word in a host, how many letters they are, and
# the share of unwanted URLs from which they count as a sign.
EDGE_PRIOR, EDGE_LETTERS, EDGE_SHARE = 1.0, 4, 0.7


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], give: int) -> Column:
    """Part ``give`` of the longest rule that fits (0 the verdict, 1 the rule), or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule[1].partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule[give])).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of the characters of a short text."""
    letters = F.split(text, "")
    n = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n
    total = lambda acc, c: acc - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), total)


def _edges(host: Column) -> Column:
    """The distinct first and last letters of the words in a host, its top-level suffix left out."""
    names = F.split(F.regexp_replace(host, r"(^|\.)[^.]*$", ""), "[.-]")
    first = F.transform(names, lambda n: F.concat(F.left(n, F.lit(EDGE_LETTERS)), F.lit("-")))
    last = F.transform(names, lambda n: F.concat(F.lit("-"), F.right(n, F.lit(EDGE_LETTERS))))
    return F.array_distinct(F.concat(first, last))


def url_features(rows: DataFrame, suffixes: DataFrame, edges: DataFrame, url: str = "url", label: Column | None = None) -> DataFrame:
    """Add the lexical features of each URL.

    ``suffixes`` has ``suffix`` and ``suffix_unwanted``, ``edges`` the one row of
    ``edge_statistics``.  A suffix that no labelled URL has, and a null URL, count as
    half unwanted.  ``label`` marks rows that ``edges`` was counted on: each is left out
    of its own statistics, so that the trees see what an unknown URL would show.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_of(F.col(url)), path_of(F.col(url))
    count = lambda c, what: F.regexp_count(c, F.lit(what)).cast("double")
    own, once = (F.lit(0.0), 0) if label is None else (label, 1)

    def is_sign(edge: Column) -> Column:
        seen = F.try_element_at("known_edges", edge)
        share = (seen["unwanted"] - own + EDGE_PRIOR * 0.5) / (seen["urls"] - once + EDGE_PRIOR)
        return F.coalesce(share >= EDGE_SHARE, F.lit(False))

    made = rows.withColumn("known_edges", edges.scalar()).withColumns({
        "url_length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "host_depth": count(host, r"\."),
        "path_depth": count(path, "/"),
        "digit_ratio": count(text, "[0-9]") / F.greatest(F.length(text), F.lit(1)),
        "host_entropy": _entropy(host),
        "n_params": count(text, "[?&][^=&#]+="),
        "suffix": F.substring_index(host, ".", -1),
        "unwanted_edges": F.size(F.filter(_edges(host), is_sign)).cast("double"),
    })
    joined = made.join(suffixes, "suffix", "left")
    return joined.fillna(0.5, ["suffix_unwanted"]).drop("suffix", "known_edges")


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """The smoothed share of unwanted URLs under each top-level suffix, one row per suffix."""
    suffix = F.substring_index(host_of(F.col("url")), ".", -1).alias("suffix")
    share = (F.sum("unwanted") + SUFFIX_PRIOR * 0.5) / (F.count("unwanted") + SUFFIX_PRIOR)
    return labelled.groupBy(suffix).agg(share.alias("suffix_unwanted"))


def edge_statistics(labelled: DataFrame) -> DataFrame:
    """One row with a map from the first and last letters of hosts' words to their labelled ``urls`` and how many are ``unwanted``."""
    seen = labelled.select(F.explode(_edges(host_of(F.col("url")))).alias("edge"), "unwanted")
    counts = seen.groupBy("edge").agg(F.struct(F.sum("unwanted").alias("unwanted"), F.count("*").alias("urls")).alias("seen"))
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("edge", "seen"))).alias("edges"))


def labelled_urls(rows: DataFrame) -> DataFrame:
    """The built-in labelled URLs as a table (``url``, ``unwanted``) in the session of ``rows``."""
    literal = lambda urls, label: [F.struct(F.lit(u).alias("url"), F.lit(label).alias("unwanted")) for u in urls]
    table = F.array(*literal(WANTED_URLS, 0.0), *literal(UNWANTED_URLS, 1.0))
    return rows.sparkSession.range(1, numPartitions=1).select(F.inline(table))


def train_url_model(labelled: DataFrame, suffixes: DataFrame, edges: DataFrame) -> GBTClassificationModel:
    """Fit boosted trees to labelled URLs (``url``, ``unwanted`` 0 or 1)."""
    made = url_features(labelled, suffixes, edges, label=F.col("unwanted"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(made)
    trees = GBTClassifier(labelCol="unwanted", featuresCol="features", maxIter=12, maxDepth=3, minInstancesPerNode=6, seed=5)
    return trees.fit(rows.select("features", "unwanted").coalesce(1))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    labelled: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Each page's ``host``, ``path``, deciding ``rule`` (or null) and ``verdict``.

    The longest rule that fits decides; other URLs are blocked where the trees
    give them a chance of more than a half of being unwanted.  A null URL, or
    one without ``://``, has an empty host and path and is left to the trees.
    ``labelled`` (``url``, ``unwanted`` 0 or 1) must be small enough for one task:
    thousands of URLs, not millions.
    """
    labelled = labelled if labelled is not None else labelled_urls(pages)
    suffixes = suffix_statistics(labelled)
    edges = edge_statistics(labelled)
    model = train_url_model(labelled, suffixes, edges)
    rows = pages.select(F.col(key), F.col(url).alias("url"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(url_features(rows, suffixes, edges))
    scored = model.transform(rows)
    chance = vector_to_array("probability")[1]
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    own = F.when(chance > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        key, host.alias("host"), path.alias("path"),
        match_rule(host, path, rules, 1).alias("rule"),
        F.coalesce(match_rule(host, path, rules, 0), own).alias("verdict"),
        chance.alias("chance_unwanted"),
    )
