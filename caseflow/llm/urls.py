"""URL filtering: rules first, then a linear model on character n-grams.

A list of rules allows or blocks hosts with all their subdomains, by path prefix. URLs that no rule
covers are judged by a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import ascii_lower, small_table, table

#: Host and path prefix with the verdict for what lies below them.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Made-up URLs that show what to block: gambling, pills, adult content, spam and advert servers.
BLOCKED = """
casino-royal.test/play casino-win.test/en/12 www.online-casino.test/slots best-casino.test/bonus
free-bets.test/en/4 bets-today.test/odds sports-bet.test/live poker-win.test/table win-big.test/jackpot lucky-slots.test/spin
cheap-pills.test/fr/9 buy-pills.test/order www.pills-shop.test/cart cheap-meds.test/sale cheap-viagra.test/buy
adult-x.test/de/3 adult-video.test/watch xxx-adult.test/cam www.free-xxx.test/1 sex-cam.test/live
spam-farm.test/en/7 link-farm.test/1 seo-spam.test/links spam-links.test/page free-spam.test/x
ads-track.test/en/5 track-ads.test/pixel ads-server.test/click www.ad-track.test/banner click-ads.test/go
""".split()
#: Made-up URLs that show what to keep. They outnumber the others, as ordinary sites do.
ALLOWED = """
www.city-library.test/en/12 blog.garden.test/2020/roses news.harbour.test/fr/88 university.test/research/physics
www.school.test/de/4 museum.test/collection/page history.test/en/345 m.weather.test/forecast recipes.test/bread
blog.theren.test/en/960 therand.test/es/45 m.thering.test/en/25 thoned.test/fr/825 www.thertion.test/en/148.html
tionble.test/de/612 ththan.test/en/369 edition.test/en/77 station.test/es/533 www.nation.test/en/618
hospital.test/patients/visit parliament.test/bills/2021 science.test/article/99 travel-guide.test/en/lisbon
open-source.test/docs/install music-school.test/lessons www.river-trust.test/about farm-museum.test/en/3
track-and-field.test/results free-software.test/download town-hall.test/en/opening-hours www.weather-station.test/today
en.encyclopedia.test/wiki/River de.encyclopedia.test/wiki/Fluss code.test/tools/editor code.test/login docs.python-guide.test/tutorial
www.bakery.test www.dentist-in-town.test/contact www.law-firm.test/people forum.cycling.test/thread/81 shop.books.test/novels
www.bank.test/accounts www.insurance.test/claims cinema.test/tonight theatre.test/season/2021 www.football-club.test/fixtures
daily-paper.test/2019/07/04/election evening-post.test/sport/cricket radio.test/listen tv-guide.test/tonight magazine.test/issue/12
www.ministry-of-health.test/advice county-council.test/waste police.test/report tax-office.test/forms embassy.test/visa
college.test/courses/biology www.uni-north.test/~smith/papers journal.test/vol3/issue2 archive.test/abs/1234 conference.test/2022/program
hotel-seaview.test/rooms airline.test/book railway.test/timetable car-hire.test/offers campsite.test/prices map.test/place/bridge
software.test/download/linux hosting.test/support status.test/history api.test/v2/reference cloud-storage.test/pricing
family-photos.test/albums my-kitchen.test/soup knitting.test/patterns birdwatching.test/owls chess-club.test/puzzles
furniture.test/tables clothes.test/jackets phones.test/compare bicycles.test/repair garden-centre.test/tools supermarket.test/recipes
charity.test/donate church.test/services www.animal-rescue.test/dogs volunteers.test/join refugees.test/help youth-centre.test/events
video.test/watch music.test/artist/jones podcasts.test/episode/9 games.test/board-games social.test/profile/anna
estate-agent.test/flats builder.test/kitchens plumber.test/emergency electrician.test/faq vet.test/opening-hours pharmacy.test/advice
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path of a URL; both empty without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(part(1)), part(2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a text like `net/`, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        below = (host == name) | host.endswith("." + name)
        found = F.when(below & path.startswith(slash + start), rule).otherwise(found)
    return found


def n_grams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path, marked by where they come from."""
    def grams(text: Column, mark: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    # The last label of a host and the numbers in a path say nothing about the content.
    name = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("."))
    return F.concat(*(grams(t, m, n) for t, m in ((name, "h"), (F.regexp_replace(path, "[0-9]+", "0"), "p")) for n in sizes))


def train(labelled: DataFrame, size: int = 1 << 15, strength: float = 0.01) -> PipelineModel:
    """A model from a small table of `url` and `blocked` (0 or 1)."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.select(n_grams(host, path).alias("n_grams"), F.col("blocked").cast("double").alias("blocked"))
    hashed = HashingTF(inputCol="n_grams", outputCol="hashed", numFeatures=size, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(
        featuresCol="hashed", labelCol="blocked", regParam=strength, maxIter=50, rawPredictionCol="margin")]).fit(rows.coalesce(1))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of labelled example URLs."""
    return small_table(spark, [(f"https://{u}", b) for b, urls in ((1, BLOCKED), (0, ALLOWED)) for u in urls], ["url", "blocked"])


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
          threshold: float = 0.5) -> DataFrame:
    """`id`, `host`, `path`, the `rule` that fits or null, `verdict` and the model's `score` of every row.

    Null URLs and those without `://` have an empty host and path and are allowed. Repeated rows
    are judged one by one.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    scored = model.transform(rows.withColumn("n_grams", n_grams(F.col("host"), F.col("path"))))
    score = F.when(F.col("host") != "", vector_to_array("probability")[1]).otherwise(0.0)
    ruled = scored.select("id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("rule"), score.alias("score"))
    verdict = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    for rule, what in rules.items():
        verdict = F.when(F.col("rule") == rule, what).otherwise(verdict)
    return ruled.withColumn("verdict", verdict)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    judged = judge(table(spark, sf_dir, "pages"), train(labelled_urls(spark)), RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")
