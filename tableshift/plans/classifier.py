"""Propose a category for tickets whose label maps to no category id.

A naive Bayes model is learned from the words of each ticket's name and of
its comments, over the tickets whose label does map to an id. Everything is
expressed as DataFrame aggregations and joins:

* Words are reduced to one (ticket, word) row with a map-side partial step,
  so a ticket with a very large number of comments still yields at most one
  row per distinct word, and no ticket's text is ever concatenated. A word
  counts once per ticket (presence), which keeps long comment threads from
  drowning the signal.
* Every word takes part, by its evidence. A word's share of tickets in a
  category is drawn towards the category's share of all tickets, as if
  ``EVIDENCE`` more tickets had used it. Its weights then shrink the closer its
  spread over the categories (chi-square) is to what chance gives, so the many
  words that tell nothing don't add up to a verdict.
* The model is a sparse table of (word, category, weight) rows for the pairs
  seen in training, plus one prior per category. Scoring a ticket adds up its
  words' weights per category, over the fixed set of target categories.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableshift.functions.expressions import recode
from tableshift.operators import keyed_join
from tableshift.plans.constants import TICKET_CATEGORIES
from tableshift.plans.tickets import migrate_tickets
from tableshift.session import shared_dir

# Letters, combining marks and digits make words; anything else separates them.
WORD_SPLIT = r"[^\p{L}\p{M}\p{N}]+"
EVIDENCE = 50.0
CATEGORY_IDS = tuple(sorted(set(TICKET_CATEGORIES.values())))


def ticket_words(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """(``ticket_id``, ``word``): the lower-cased words of each ticket and its
    comments, once each. The texts are read and split only once."""
    def words(df: DataFrame, key: str, text: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull())
                  .select(F.col(key).alias("ticket_id"),
                          F.explode(F.split(F.lower(F.col(text)), WORD_SPLIT)).alias("word"))
                  .where("word <> ''"))
    shared_dir(tickets.sparkSession)
    return words(tickets, "id", "name").unionByName(words(comments, "ticket_id", "note")).distinct().checkpoint()


def labelled_tickets(tickets: DataFrame) -> DataFrame:
    """(``ticket_id``, ``category_id``) for tickets whose label maps to a
    target category."""
    category = recode("report_id", TICKET_CATEGORIES)
    return (tickets.select(F.col("id").alias("ticket_id"), category.alias("category_id"))
                   .where(F.col("category_id").isin(list(CATEGORY_IDS))))


def train(words: DataFrame, labels: DataFrame, evidence: float = EVIDENCE) -> tuple[DataFrame, dict[int, float]]:
    """The weights (``word``, ``category_id``, ``weight``) of the pairs seen in
    training, and each category's share of the tickets.

    A weight is the gain over a category that the word was never seen in; what
    a word adds to all categories alike is left out.
    """
    counts = {r["category_id"]: r["count"] for r in labels.groupBy("category_id").count().collect()}
    total = sum(counts.values()) + len(CATEGORY_IDS)
    shares = {c: (counts.get(c, 0) + 1) / total for c in CATEGORY_IDS}
    share = F.element_at(_literal_map(shares), F.col("category_id"))
    seen = words.join(labels, "ticket_id").groupBy("word", "category_id").agg(F.count("*").alias("tickets"))
    # At most one row per category and word.
    of_word = Window.partitionBy("word")
    uses = F.sum("tickets").over(of_word)
    spread = F.greatest(F.sum(F.col("tickets") ** 2 / share).over(of_word) / uses - uses, F.lit(0.0))
    trust = (spread / (spread + max(1, len(counts) - 1))) ** 4
    weight = trust * F.log1p(F.col("tickets") / (share * evidence))
    return seen.select("word", "category_id", weight.alias("weight")), shares


def _literal_map(values: dict) -> F.Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def predict(model: tuple[DataFrame, dict[int, float]], words: DataFrame, ticket_ids: DataFrame) -> DataFrame:
    """Best category and its probability for each ticket of ``ticket_ids``."""
    weights, shares = model
    ids = ticket_ids.select("ticket_id")
    priors = F.explode(_literal_map({c: math.log(p) for c, p in shares.items()})).alias("category_id", "weight")
    told = keyed_join(words.join(ids, "ticket_id", "left_semi"), weights, "word", "word", "inner")
    scores = (told.select("ticket_id", "category_id", "weight").unionByName(ids.select("ticket_id", priors))
                  .groupBy("ticket_id", "category_id").agg(F.sum("weight").alias("score")))
    # One entry per category.
    ranked = scores.groupBy("ticket_id").agg(F.collect_list("score").alias("all"), F.max(
        F.struct("score", (-F.col("category_id")).alias("category"))).alias("best"))
    mass = F.aggregate("all", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best.score")))
    return ranked.select("ticket_id", (-F.col("best.category")).alias("category_id"), (1 / mass).alias("probability"))


def propose_categories(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """For migrated tickets with no category id: ``id``, the raw label, the
    proposed ``category_id`` and its ``probability``."""
    labels = labelled_tickets(tickets)
    words = ticket_words(tickets, comments)
    model = train(words, labels)
    unmapped = (migrate_tickets(tickets).where(F.col("category_id").isNull())
                .select(F.col("id").alias("ticket_id")))
    proposals = predict(model, words, unmapped)
    labels = tickets.select(F.col("id").alias("ticket_id"), F.col("report_id").alias("label"))
    return (unmapped.join(labels, "ticket_id").join(proposals, "ticket_id", "left")
            .select(F.col("ticket_id").alias("id"), "label",
                    F.col("category_id").alias("proposed_category_id"), "probability"))


def held_out_accuracy(tickets: DataFrame, comments: DataFrame, folds: int = 5) -> dict:
    """Accuracy on labelled tickets left out of training (one fold of
    ``folds``, chosen by a hash of the id), next to always guessing the most
    frequent category."""
    labels = labelled_tickets(tickets)
    held = F.pmod(F.xxhash64("ticket_id"), F.lit(folds)) == 0
    words = ticket_words(tickets, comments)
    model = train(words, labels.where(~held))
    test = labels.where(held)
    guessed = predict(model, words, test).withColumnRenamed("category_id", "guess")
    scored = test.join(guessed, "ticket_id", "left")
    n = scored.count()
    right = scored.where(F.col("guess") == F.col("category_id")).count()
    common = labels.where(~held).groupBy("category_id").count().orderBy(F.desc("count")).first()
    majority = test.where(F.col("category_id") == common["category_id"]).count() if common else 0
    return {"tested": n, "accuracy": right / n if n else 0.0,
            "majority_accuracy": majority / n if n else 0.0}
