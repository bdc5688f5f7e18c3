"""Word-piece vectors and picture scores against plain loops. The words and pictures are made up."""

import os
import random

import numpy as np
import pytest

from conftest import data_root
from wardstat.operators.rasters import resample
from wardstat.operators.word_pieces import PieceCutter, piece_embedding
from wardstat.plans.images import chest_xray_evaluation_query, score_pictures
from wardstat.plans.notes import note_embedding_query
from wardstat.sources.tables import read_table


def plain_pieces(text, vocabulary, limit=128):
    """Longest match by trying every length, over text cleaned character by character."""
    kept = "".join(c if c in "abcdefghijklmnopqrstuvwxyz0123456789" else f" {c} " if c in ".," else " " for c in (text or "").lower())
    found = []
    for word in kept.split():
        pieces, at = [], 0
        while at < len(word):
            sizes = [n for n in range(len(word) - at, 0, -1) if ("##" if at else "") + word[at : at + n] in vocabulary]
            if not sizes or len(word) > 100:
                pieces = ["[UNK]"]
                break
            pieces.append(("##" if at else "") + word[at : at + sizes[0]])
            at += sizes[0]
        found += pieces
    return ["[CLS]", *found[: limit - 2], "[SEP]"] if found else []


@pytest.fixture(scope="module")
def encoder(spark):
    return read_table(spark, os.path.join(data_root(), "sf0.001"), "word_pieces")


def test_note_vectors_equal_a_plain_tokenizer(spark, encoder):
    vectors = {r["piece"]: np.array(r["vector"]) for r in encoder.collect()}
    rng = random.Random(7)
    letters = "aabcdeeinorstt0159.,  \n-É🙂##[]"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "  ", "🙂", "Patient afebrile, BP: 120/80.", "[CLS] [UNK] ##ed", "a" * 100, "a" * 101, "fever " * 300, "x " * 125 + "patient patient", "a" * 50_000]
    table = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string").repartition(3)
    found = {r["row_id"]: r["embedding"] for r in piece_embedding(table, "row_id", "text", encoder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        pieces = plain_pieces(text, vectors)
        if pieces:
            np.testing.assert_allclose(found[i], np.mean([vectors[p] for p in pieces], axis=0), rtol=1e-5, atol=1e-6)
        else:
            assert found[i] is None


def test_a_row_of_pieces_is_cut_inside_a_word(encoder):
    cutter = PieceCutter([r["piece"] for r in encoder.collect()])
    assert len(cutter.text("patient " * 63)) == 128 and len(cutter.text("x " * 125 + "patient")) == 128
    assert cutter.text("patient " * 64) == cutter.text("patient " * 63)


def test_every_note_has_its_row(spark):
    for scale in ("odd", "sf0.01"):
        root = os.path.join(data_root(), scale)
        notes = read_table(spark, root, "notes")
        found = note_embedding_query(spark, root)
        assert found.count() == notes.count() and found.where("embedding is not null and size(embedding) <> 32").count() == 0


def plain_resample(picture, size):
    """Each new pixel as a mean over a fine grid that both picture sizes divide."""
    fine = np.kron(picture, np.ones((size, size)))
    return np.array([[block.mean() for block in np.hsplit(row, size)] for row in np.vsplit(fine, size)])


@pytest.mark.parametrize("shape", [(32, 32), (48, 32), (7, 5), (1, 3), (16, 16)])
def test_resampling_keeps_areas(shape):
    pictures = np.random.default_rng(1).integers(0, 256, (3, *shape))
    np.testing.assert_allclose(resample(pictures, 16), [plain_resample(p, 16) for p in pictures])


def test_picture_scores_equal_a_plain_loop(spark):
    root = os.path.join(data_root(), "sf0.1")
    pictures, classifier = read_table(spark, root, "xray_images"), read_table(spark, root, "xray_classifier")
    classes = sorted(classifier.collect(), key=lambda r: r["class"])
    found = {r["image_id"]: r for r in score_pictures(pictures, classifier).collect()}
    damaged = 0
    for row in pictures.collect():
        got = found.pop(row["image_id"])
        if row["pixels"] is None or len(row["pixels"]) != row["height"] * row["width"]:
            damaged += 1
            assert got["scores"] is None and got["predicted"] is None
            continue
        small = plain_resample(np.reshape(row["pixels"], (row["height"], row["width"])), 16) / 255
        scores = [r["bias"] + sum(w * x for w, x in zip(r["weights"], small.ravel())) for r in classes]
        np.testing.assert_allclose(got["scores"], scores)
        assert got["predicted"] == classes[int(np.argmax(scores))]["class"] and got["truth"] == row["label"]
    assert damaged and not found


def test_damaged_pictures_are_counted(spark):
    root = os.path.join(data_root(), "sf0.1")
    report = {r["class"]: r for r in chest_xray_evaluation_query(spark, root).collect()}
    total = read_table(spark, root, "xray_images").where("split = 'test'").count()
    assert set(report) == {"NORMAL", "PNEUMONIA", "macro avg", "weighted avg"}
    assert report["macro avg"]["support"] + report["macro avg"]["damaged"] == total
    assert report["NORMAL"]["damaged"] + report["PNEUMONIA"]["damaged"] == report["weighted avg"]["damaged"] > 0
    assert report["weighted avg"]["f1"] > 0.7


def test_odd_pictures_are_damaged(spark):
    rows = [(1, 2, 2, [0, 255, 0, None]), (2, 2, 2, [0, 1, 2, 256]), (3, 0, 0, []), (4, None, 2, [1, 2]), (5, 2, 2, [0, 255, 255, 0]), (6, 1, 4, [9] * 4)]
    pictures = spark.createDataFrame([(i, "test", "A", h, w, p) for i, h, w, p in rows], "image_id long, split string, label string, height int, width int, pixels array<int>")
    classifier = spark.createDataFrame([("A", 0.0, [1.0]), ("B", 0.5, [0.0])], "class string, bias double, weights array<double>")
    found = {r["image_id"]: r["predicted"] for r in score_pictures(pictures.coalesce(1), classifier).collect()}
    assert found == {1: None, 2: None, 3: None, 4: None, 5: "A", 6: "B"}
