"""Chest X-ray evaluation on tiny images written by the test."""

import struct

import numpy as np

from wardstat.plans import images


def _bmp(path, pixels: np.ndarray) -> None:
    """Write a 24-bit BMP (bottom-up rows, BGR, rows padded to 4 bytes)."""
    h, w, _ = pixels.shape
    row = (w * 3 + 3) // 4 * 4
    body = b"".join(pixels[y, :, ::-1].astype(np.uint8).tobytes().ljust(row, b"\0") for y in range(h - 1, -1, -1))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    path.write_bytes(header + info + body)


def test_evaluate_images(spark, tmp_path):
    # Made-up images for the test: dark "normal" and bright "pneumonia" squares.
    for cls, level in (("NORMAL", 30), ("PNEUMONIA", 220)):
        folder = tmp_path / "test" / cls
        folder.mkdir(parents=True)
        for i in range(3):
            _bmp(folder / f"{i}.bmp", np.full((9 + i, 7, 3), level + i, dtype=np.uint8))

    def make_model():
        def predict(x: np.ndarray) -> np.ndarray:
            bright = x.mean(axis=1)
            return np.stack([1 - bright, bright], axis=1).astype(np.float32)

        return predict

    preds, report, cm = images.evaluate_images(spark, str(tmp_path), make_model, size=16)
    p = preds.toPandas()
    assert len(p) == 6 and (p["truth"] == p["predicted"]).all()
    rep = {r["class"]: r for r in report.collect()}
    assert rep["NORMAL"]["f1"] == 1.0 and rep["weighted avg"]["support"] == 6
    assert sorted((r.truth, r.predicted, r.n) for r in cm.collect()) == [
        ("NORMAL", "NORMAL", 3), ("NORMAL", "PNEUMONIA", 0), ("PNEUMONIA", "NORMAL", 0), ("PNEUMONIA", "PNEUMONIA", 3)
    ]
    pixels = images.prepare_images(images.read_labeled_images(spark, str(tmp_path), "test"), 16).collect()
    assert all(len(r.pixels) == 16 * 16 * 3 and 0 <= min(r.pixels) <= max(r.pixels) <= 1 for r in pixels)


def test_model_embedding_pools_every_window(spark):
    import numpy as np

    from wardstat.operators.embedding import model_embedding

    # Made-up encoder for the test: the vector is (number of tokens, 1) per window.
    def make_encoder():
        def encode(texts: np.ndarray) -> np.ndarray:
            return np.array([[len(str(t).split()), 1.0] for t in texts], dtype=np.float32)

        return encode

    df = spark.createDataFrame([(1, " ".join(["w"] * 300)), (2, "a b"), (3, "   ")], "id long, text string")
    got = {r.id: r.embedding for r in model_embedding(df, "id", "text", make_encoder, dim=2, max_tokens=128).collect()}
    assert got[1] == [(128 + 128 + 44) / 3, 1.0] and got[2] == [2.0, 1.0] and 3 not in got
