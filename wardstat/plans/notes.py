"""Clinical notes and their vectors: cleaning, sampling, clustering, projection, neighbours.

Note vectors are joined to notes on ``row_id`` (never by position). The
nearest-neighbour search is exact and blocked (see the neighbours
operator); clustering and projection fit small models and score every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.aggregates import vector_mean
from wardstat.operators.clustering import kmeans_on_vectors
from wardstat.operators.neighbours import knn_self_join
from wardstat.operators.projection import fit_pca, project
from wardstat.operators.sampling import sample_n
from wardstat.operators.word_pieces import piece_embedding
from wardstat.session import dataset_dir
from wardstat.sources.tables import read_table

VECTOR_DIM = 32


def note_text_clean(notes: DataFrame) -> DataFrame:
    """Lower-case, keep a-z, digits, '.' and ',', collapse white space; null stays null."""
    return notes.select("row_id", C.clean_text("text", "notes").alias("clean_text"))


def note_text_clean_query(spark: SparkSession, root: str) -> DataFrame:
    return note_text_clean(read_table(spark, root, "notes"))


def note_sample(notes: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``min(n, notes)`` notes, each equally likely."""
    return sample_n(notes.select("row_id", "subject_id", "category", "text"), ["row_id"], n, seed)


def note_sample_query(spark: SparkSession, root: str) -> DataFrame:
    return note_sample(read_table(spark, root, "notes"))


def note_clusters(spark: SparkSession, vectors: DataFrame, path: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k-means topic groups of note vectors; centres and sizes are written to ``path``."""
    assigned, centres = kmeans_on_vectors(vectors, "row_id", "embedding", k, seed)
    centres.write.mode("overwrite").parquet(f"{path}/centres")
    return assigned


def note_clusters_query(spark: SparkSession, root: str) -> DataFrame:
    return note_clusters(spark, read_table(spark, root, "note_vectors"), dataset_dir(spark, "note_clusters", root))


def note_projection(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    rows = vectors.where(F.col("embedding").isNotNull())
    model = fit_pca(rows, "embedding", dim, 2)
    return project(rows, "embedding", model).select("row_id", "pc1", "pc2")


def note_projection_query(spark: SparkSession, root: str) -> DataFrame:
    return note_projection(read_table(spark, root, "note_vectors"))


def mean_note_embedding(notes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Element-wise mean of each patient's note vectors, with their count."""
    joined = vectors.where(F.col("embedding").isNotNull()).join(notes.select("row_id", "subject_id"), "row_id")
    return vector_mean(joined, "subject_id", "embedding")


def mean_note_embedding_query(spark: SparkSession, root: str) -> DataFrame:
    return mean_note_embedding(read_table(spark, root, "notes"), read_table(spark, root, "note_vectors"))


def note_neighbours(vectors: DataFrame, k: int = 3) -> DataFrame:
    """The k nearest other vectors of every note vector, nearest first."""
    found = knn_self_join(vectors, "row_id", "embedding", k)
    return found.select(F.col("query_id").alias("query_row_id"), "rank", F.col("id").alias("row_id"), "distance")


def note_neighbours_query(spark: SparkSession, root: str) -> DataFrame:
    return note_neighbours(read_table(spark, root, "note_vectors"))


def note_embedding(notes: DataFrame, encoder: DataFrame) -> DataFrame:
    """A vector per note: the mean over its first 128 word pieces, marks included. Notes without words get null."""
    return piece_embedding(notes, "row_id", "text", encoder)


def note_embedding_query(spark: SparkSession, root: str) -> DataFrame:
    return note_embedding(read_table(spark, root, "notes"), read_table(spark, root, "word_pieces"))


# ------------------------------------------------------------------ SQL statements

# Mean note vector per patient, in plain SQL.
MEAN_NOTE_EMBEDDING_SQL = """
  with j as (
    select n.subject_id, v.row_id, v.embedding from note_vectors v join notes n on v.row_id = n.row_id
    where v.embedding is not null
  ), e as (select subject_id, row_id, unnest(embedding) as x, generate_subscripts(embedding, 1) as i from j),
  m as (select subject_id, i, avg(cast(x as double)) as x from e group by 1, 2),
  c as (select subject_id, count(*) as n_vectors from j group by 1)
  select c.subject_id, c.n_vectors, list(m.x order by m.i) as embedding
  from c join m on c.subject_id = m.subject_id group by c.subject_id, c.n_vectors
"""

# Three nearest other vectors of every note vector, over all pairs, in plain SQL.
NOTE_NEIGHBOURS_SQL = """
  with v as (select row_id, embedding from note_vectors where embedding is not null),
  e as (select row_id, unnest(embedding) as x, generate_subscripts(embedding, 1) as i from v),
  d as (
    select a.row_id as query_row_id, b.row_id, sum((cast(a.x as double) - cast(b.x as double)) ^ 2) as distance
    from e a join e b on a.i = b.i and a.row_id <> b.row_id group by 1, 2
  ), r as (select *, row_number() over (partition by query_row_id order by distance, row_id) as rank from d)
  select query_row_id, cast(rank as integer) as rank, row_id, distance from r where rank <= 3
"""

# Cleaned note text, in plain SQL.
NOTE_TEXT_CLEAN_SQL = """
  select row_id,
    regexp_replace(regexp_replace(regexp_replace(lower("text"), '[^a-z0-9\\s.,]', ' ', 'g'), '\\s+', ' ', 'g'), '^ | $', '', 'g') as clean_text
  from notes
"""

# The 1,000 notes of lowest seeded key hash, in plain SQL.
NOTE_SAMPLE_SQL = """
  select row_id, subject_id, category, "text" from notes
  order by ('0x' || substr(md5('42:' || cast(row_id as varchar)), 1, 15))::bigint, row_id
  limit 1000
"""
