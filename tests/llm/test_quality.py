"""The quality classifier: held-out accuracy on made-up texts, the gradient, and odd rows."""
import numpy as np
from pyspark.sql import functions as F

from geoflux.llm import quality


def made_up(count, seed=0):
    """Plain sentences (1), and texts of which one passage is junk (0)."""
    rng = np.random.default_rng(seed)
    words = [w.encode() for w in "the river runs past old mills and small towns before it meets a wide grey sea".split()]
    texts, labels = [], []
    for i in range(count):
        text = [rng.choice(words) for _ in range(int(rng.integers(20, 500)))]
        if i % 2:
            at = int(rng.integers(0, len(text)))
            text[at:at + 80] = [w.upper() + b"!!" for w in text[at:at + 80]] or [b"BUY!!"] * 20
        texts.append(b" ".join(text))
        labels.append(1 - i % 2)
    return texts, np.array(labels)


def test_passages_cover_every_byte():
    texts = [b"", b"a", b"word " * 1000, b""]
    data, owner, text = quality.passages(texts)
    assert data.tobytes() == b"".join(texts) and text.tolist() == [0, 1] + [2] * 9 + [3]
    assert (np.diff(owner) >= 0).all() and set(owner) == set(range(1, 11))


def test_repeated_words_are_counted_in_their_passage():
    found = quality.passage_features(np.frombuffer(b"one one two onetwo two", dtype=np.uint8), np.array([0] * 11 + [1] * 11), 2)
    repeats, seen = found[:, -3] ** 2, found[:, -2] ** 2
    assert np.allclose(repeats, [1 / 3, 0]) and np.allclose(seen, [1 / 3, 0])


def test_one_bad_passage_decides_and_is_attended_to():
    texts, labels = made_up(600)
    bags = []
    for t in texts[:400]:
        data, owner, of = quality.passages([t])
        bags.append(quality.passage_features(data, owner, len(of)))
    model = quality.fit(bags, labels[:400], steps=200)
    got = quality.scores(model, texts[400:])
    assert ((got >= 0.5) == labels[400:]).mean() > 0.95 and got.min() >= 0 and got.max() <= 1


def test_very_long_text_is_scored_whole(monkeypatch):
    texts, labels = made_up(60)
    rng = np.random.default_rng(0)
    model = quality.Model(*[rng.normal(0, 0.3, s).astype(np.float32) for s in (
        (quality.FEATURES, quality.ENCODED), (quality.ENCODED, quality.ATTENTION), (quality.ENCODED, quality.ATTENTION),
        (quality.ATTENTION,), (quality.ENCODED + 1,))])
    long = b" ".join(texts) * 20
    whole = quality.scores(model, [b"", long, b"x"])
    monkeypatch.setattr(quality, "GROUP_BYTES", 1 << 40)
    assert np.allclose(whole, quality.scores(model, [b"", long, b"x"]), atol=1e-5)


def test_training_and_scores_of_odd_rows(spark, rows, odd):
    texts, labels = made_up(120)
    labelled = rows([(i, t.decode(), "en", "s") for i, t in enumerate(texts)]).withColumn(
        "label", F.when(F.col("doc_id") == 1, None).when(F.col("doc_id") == 2, 7).otherwise(1 - F.col("doc_id") % 2))
    model = quality.train(labelled, training_documents=100)
    got = odd.select("doc_id", quality.score(F.col("text"), model).alias("s")).toPandas().set_index("doc_id").s
    assert len(got) == 9 and got.between(0, 1).all() and got[1] == got[2] and got[5] == got[6] and got[3] == got[4]
    for none in (labelled.where("false"), labelled.where("label = 1")):
        assert quality.scores(quality.train(none), [b"", b"abc"]).std() < 1e-6
