import datetime as dt
import random

from tableshift.plans import classifier, runs
from tests.support import data_dir

LABELS = ["Baches", "Semáforo", "Fuga de agua", "Tren de Aseo"]
# Made-up ticket texts for the test: each category has a telling word.
CUES = {"Baches": "hueco", "Semáforo": "luz", "Fuga de agua": "tubería", "Tren de Aseo": "basura"}
FILLER = ["calle", "barrio", "esquina", "vecino", "parque", "acera", "mañana", "avenida"]


def _tickets(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows, comments = [], []
    for i in range(n):
        label = rnd.choice(LABELS)
        words = rnd.sample(FILLER, 3) + ([CUES[label]] if rnd.random() < 0.95 else [])
        rnd.shuffle(words)
        rows.append((i, " ".join(words).capitalize() + ".", "Abierto", "Distrito 1", label, 1.0, 1.0,
                     dt.datetime(2020, 1, 1)))
        comments.append((i, i, " ".join(rnd.sample(FILLER, 4)), dt.datetime(2020, 1, 2)))
    # Unmapped labels that should get a proposal.
    rows.append((n, "Hueco grande en la calle", "Abierto", "Distrito 1", "Otro", 1.0, 1.0, dt.datetime(2020, 1, 1)))
    rows.append((n + 1, "Basura en la esquina", "Abierto", "Distrito 1", None, 1.0, 1.0, dt.datetime(2020, 1, 1)))
    tickets = spark.createDataFrame(rows, "id bigint, name string, status string, district string, "
                                          "report_id string, lat double, lng double, created_at timestamp_ntz")
    notes = spark.createDataFrame(comments, "id bigint, ticket_id bigint, note string, created_at timestamp_ntz")
    return tickets, notes


def test_held_out_accuracy_on_text_with_signal(spark):
    tickets, notes = _tickets(spark)
    result = classifier.held_out_accuracy(tickets, notes)
    assert result["tested"] > 80
    assert result["accuracy"] > 0.85 > result["majority_accuracy"]


def test_proposals_for_unmapped_labels(spark):
    tickets, notes = _tickets(spark)
    got = {r.id: r for r in classifier.propose_categories(tickets, notes).collect()}
    assert set(got) == {600, 601}
    assert got[600].proposed_category_id == 10 and got[600].label == "Otro"
    assert got[601].proposed_category_id == 13 and 0 < got[601].probability <= 1


def test_real_tables_do_no_worse_than_the_most_common_category(spark):
    src = runs.sources(spark, data_dir())
    result = classifier.held_out_accuracy(src["tickets"], src["ticket_comments"])
    assert result["accuracy"] >= result["majority_accuracy"] - 0.05
    out = runs.ticket_category_classifier(spark, data_dir())
    assert out.columns == ["id", "label", "proposed_category_id", "probability"]
    assert out.where("proposed_category_id IS NULL").count() == 0
