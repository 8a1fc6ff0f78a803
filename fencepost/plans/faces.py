"""Face jobs: camera frames, detected faces and the watch list.

Probes are detected faces of camera frames, one per (image_id, face_idx).
The watch list is a fixed-size lookup table; it is size-checked and
broadcast, so matching adds no shuffle on the probe side.  Frame lookups
(camera, capture time) join on image_id, which the probe deduplication has
already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.functions.scalar import l2_distance
from fencepost.operators import faces as fc
from fencepost.operators import images as im
from fencepost.plans.feeds import existing_table
from fencepost.session import cut_lineage, run_folder
from fencepost.sources.tables import read_distinct, read_table

BOX = ["top", "right", "bottom", "left"]


def frames_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """image_id, camera_id and captured_at, one row per camera frame."""
    return (read_table(spark, data_dir, "camera_frames")
            .select("image_id", "camera_id", "captured_at").distinct())


def gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gallery")


def probes(spark: SparkSession, data_dir: str, drop_copies: bool = True) -> DataFrame:
    """Detected faces of camera frames, one per (image_id, face_idx)."""
    return fc.probe_faces(read_table(spark, data_dir, "face_detections"),
                          read_table(spark, data_dir, "camera_frames"), drop_copies)


def face_gallery_matches(spark: SparkSession, data_dir: str,
                         tolerance: float = fc.TOLERANCE) -> DataFrame:
    """Every (camera face, watch-list entry) pair within the tolerance."""
    return fc.match_embeddings(probes(spark, data_dir), gallery(spark, data_dir), tolerance)


def identified(spark: SparkSession, data_dir: str, tolerance: float = fc.TOLERANCE
               ) -> DataFrame:
    return fc.identify(probes(spark, data_dir, drop_copies=False), gallery(spark, data_dir),
                       tolerance)


def identify_faces(spark: SparkSession, data_dir: str,
                   tolerance: float = fc.TOLERANCE) -> DataFrame:
    """Each camera face named from the watch list (lowest matching gallery_id),
    or left unnamed."""
    return identified(spark, data_dir, tolerance).select(
        "image_id", "face_idx", "gallery_id", "name")


def flag_unknown_faces(spark: SparkSession, data_dir: str, tolerance: float = fc.TOLERANCE,
                       unknown: str = fc.UNKNOWN_NAME) -> DataFrame:
    """Each camera face named, with every unmatched face labelled an intruder."""
    return fc.flag_unknown(identified(spark, data_dir, tolerance), unknown).select(
        "image_id", "face_idx", "known", "gallery_id", "name")


def unknown_faces(spark: SparkSession, data_dir: str,
                  tolerance: float = fc.TOLERANCE) -> DataFrame:
    """Camera faces matching nobody on the watch list, with camera and time."""
    matched = fc.lowest_matches(probes(spark, data_dir, drop_copies=False), gallery(spark, data_dir), tolerance)
    return (matched.filter(F.col("gallery_id").isNull())
            .join(frames_info(spark, data_dir), "image_id")
            .select("image_id", "face_idx", "camera_id", "captured_at"))


def labelled_face_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detected face box with the name found for it."""
    return identified(spark, data_dir).select("image_id", "face_idx", *BOX, "name")


def nearest_gallery_entries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k nearest watch-list entries of every camera face, whatever the
    tolerance."""
    return fc.nearest_entries(probes(spark, data_dir), gallery(spark, data_dir), k)


def approx_face_matches(spark: SparkSession, data_dir: str, tolerance: float = fc.TOLERANCE,
                        projections: int = 10, tables: int = 30) -> DataFrame:
    """Face-to-watch-list matches for watch lists too large to compare every
    pair: faces meet the entries that share a bucket of random projections, and
    the exact distance keeps only true matches (a true match may be missed)."""
    seen = probes(spark, data_dir, drop_copies=False).select(*fc.PROBE_KEYS, "embedding")
    met = fc.bucketed(seen, tolerance, projections, tables).select(*fc.PROBE_KEYS, "embedding", F.explode("buckets").alias("bucket"))
    dist = l2_distance(F.col("embedding"), F.col("g_embedding"))

    # With the entries at hand in every task, only true matches are shuffled.
    def match(part: DataFrame) -> DataFrame:
        listed = fc.bucketed(part, tolerance, projections, tables).select("gallery_id", F.explode("buckets").alias("bucket"))
        entries = part.select("gallery_id", F.col("embedding").alias("g_embedding"))
        return (met.join(F.broadcast(listed), "bucket").join(F.broadcast(entries), "gallery_id")
                .select(*fc.PROBE_KEYS, "gallery_id", dist.alias("distance")).filter(F.col("distance") <= tolerance).distinct())

    return fc.part_by_part(gallery(spark, data_dir), match, fc.MAX_BROADCAST_GALLERY)


def unknown_embeddings(spark: SparkSession, data_dir: str, tolerance: float = fc.TOLERANCE) -> DataFrame:
    """Faces that match nobody, each with a ``node`` of its own: a 64-bit hash of
    image_id and face_idx or, should two faces ever share one, that pair itself."""
    p = probes(spark, data_dir)
    unmatched = fc.lowest_matches(p, gallery(spark, data_dir), tolerance).filter(F.col("gallery_id").isNull())
    unknown = cut_lineage(
        p.filter(F.col("embedding").isNotNull())
        .join(unmatched, fc.PROBE_KEYS, "left_semi")
        .join(frames_info(spark, data_dir), "image_id")
        .select(F.xxhash64("image_id", "face_idx").alias("node"), "image_id", "face_idx", "camera_id",
                "captured_at", "embedding"))
    if unknown.agg(F.count_distinct("node") == F.count(F.lit(1))).first()[0]:
        return unknown
    return unknown.withColumn("node", F.struct("image_id", "face_idx"))


def recurring_unknown_faces(spark: SparkSession, data_dir: str,
                            tolerance: float = fc.TOLERANCE,
                            link_tolerance: float = fc.TOLERANCE) -> DataFrame:
    """Unknown faces grouped into recurring strangers: connected components of
    the "within ``link_tolerance``" relation, so chains of close faces link.
    A face is unknown when no watch-list entry lies within ``tolerance``.

    Every two unknown faces are compared.  Each group is named by its smallest
    member (image_id, then face_idx).
    """
    face = F.struct("image_id", "face_idx")
    unknown = unknown_embeddings(spark, data_dir, tolerance)
    labels = fc.connected_components(unknown.select("node"), fc.close_faces(unknown, link_tolerance))
    members = unknown.select("node", "image_id", "face_idx", "camera_id").join(labels, "node")
    groups = members.groupBy("label").agg(
        F.min(face).alias("first"), F.count(F.lit(1)).alias("group_size"),
        F.count_distinct("camera_id").alias("n_cameras"))
    return members.join(groups, "label").select(
        "image_id", "face_idx", F.col("first.image_id").alias("group_image_id"),
        F.col("first.face_idx").alias("group_face_idx"), "group_size", "n_cameras")


def stranger_groups(unknown: DataFrame, tolerance: float = fc.TOLERANCE, projections: int = 14,
                    tables: int = 20) -> DataFrame:
    """``node, label``: the group of each face of ``unknown`` (``node, embedding``).

    Faces of a group are linked by chains of distances within ``tolerance``; a
    group may be split where links are missed.  In each bucket of random
    projections, faces are compared with its first and last face only, so a
    stranger seen very often costs no more for each sighting than others.
    """
    faces = unknown.select("node", "embedding")
    placed = fc.bucketed(faces, tolerance, projections, tables).select("node", F.explode("buckets").alias("bucket"))
    ends = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = (placed.join(ends, "bucket").select("node", F.explode(F.array("low", "high")).alias("other"))
             .select(F.least("node", "other").alias("src"), F.greatest("node", "other").alias("dst"))
             .where("src < dst").distinct())
    left, right = (faces.select(F.col("node").alias(side), F.col("embedding").alias(f"{side}_emb")) for side in ("src", "dst"))
    close = l2_distance(F.col("src_emb"), F.col("dst_emb")) <= tolerance
    return fc.connected_components(faces.select("node"), pairs.join(left, "src").join(right, "dst").where(close).select("src", "dst"))


def recurring_unknown_faces_by_day(spark: SparkSession, data_dir: str, tolerance: float = fc.TOLERANCE) -> DataFrame:
    """Sightings of each recurring stranger per camera and day, with the number
    of days on which they came and their rank by it.

    A stranger is a group of :func:`stranger_groups`, named by its smallest
    face.  Faces without a capture time are not counted.
    """
    unknown = unknown_embeddings(spark, data_dir, tolerance)
    labels = stranger_groups(unknown, tolerance)
    members = unknown.drop("embedding").join(labels, "node")
    names = members.groupBy("label").agg(F.min(F.struct("image_id", "face_idx")).alias("first"))
    sightings = members.where("captured_at IS NOT NULL").groupBy("label", "camera_id", F.to_date("captured_at").alias("day")).agg(
        F.count("*").alias("n_faces"), F.count_distinct("image_id").alias("n_frames"))
    days = cut_lineage(sightings.groupBy("label").agg(F.count_distinct("day").alias("group_days")))
    # Ranks need one row for each number of days only.
    more = Window.orderBy(F.desc("group_days")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = days.groupBy("group_days").agg(F.count("*").alias("groups")).select(
        "group_days", (F.coalesce(F.sum("groups").over(more), F.lit(0)) + 1).alias("return_rank"))
    return (sightings.join(days, "label").join(ranks, "group_days").join(names, "label")
            .select(F.col("first.image_id").alias("group_image_id"), F.col("first.face_idx").alias("group_face_idx"),
                    "camera_id", "day", "n_faces", "n_frames", "group_days", "return_rank"))


def watchlist_hits_by_camera_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sightings of each watch-listed name per camera, first and last seen."""
    named = identified(spark, data_dir).filter(F.col("name").isNotNull())
    rows = named.join(frames_info(spark, data_dir), "image_id").filter(
        F.col("captured_at").isNotNull())
    return (rows.groupBy("camera_id", F.to_date("captured_at").alias("day"), "name").agg(
        F.count(F.lit(1)).alias("n_faces"), F.count_distinct("image_id").alias("n_frames"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen")))


def unknown_faces_by_camera_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly unknown faces and frames showing them, per camera."""
    rows = unknown_faces(spark, data_dir).filter(F.col("captured_at").isNotNull())
    return rows.groupBy("camera_id", F.date_trunc("hour", "captured_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_unknown"), F.count_distinct("image_id").alias("n_frames"))


# ---------------------------------------------------------------- frames

def number_camera_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's decodable frames numbered from 1 in capture order."""
    frames = (read_table(spark, data_dir, "camera_frames").filter(im.decodable())
              .select("image_id", "camera_id", "captured_at").distinct())
    return im.number_frames(frames).select("camera_id", "image_id", "captured_at",
                                           "frame_number")


FRAME_TABLE = ["image_id", "camera_id", "captured_at", "frame_number", "height", "width", "rgb"]


def frames_with_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable camera frames, numbered per camera, with their RGB pixels.

    Frames are numbered without their pixels, which are dealt by image once:
    there copies of a frame go and the others meet their number.
    """
    pixels = (read_table(spark, data_dir, "camera_frames").filter(im.decodable()).select("image_id", "image")
              .repartition("image_id").dropDuplicates(["image_id"]))
    return pixels.join(number_camera_frames(spark, data_dir).hint("merge"), "image_id").select(
        "image_id", "camera_id", "captured_at", "frame_number",
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        im.to_rgb().alias("rgb"))


def camera_frame_ingest(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Load camera stills, drop undecodable ones, number frames per camera and
    convert pixels to RGB; writes the frame table."""
    out = out_dir or run_folder(spark, "camera_frame_ingest")
    frames_with_pixels(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def face_identification(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Camera frames and their detected faces to a table of located, named faces.

    Faces of undecodable or unknown frames are absent.  Writes the table.
    """
    out = out_dir or run_folder(spark, "face_identification")
    frames = (read_table(spark, data_dir, "camera_frames").filter(im.decodable())
              .select("image_id", "camera_id", "captured_at").distinct())
    numbered = im.number_frames(frames)
    faces = fc.probe_faces(read_table(spark, data_dir, "face_detections"), numbered,
                           drop_copies=False)
    named = fc.identify(faces, gallery(spark, data_dir))
    table = named.join(numbered, "image_id").select(
        "image_id", "camera_id", "captured_at", "frame_number", "face_idx", *BOX,
        "gallery_id", "name")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def burglar_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None
                   ) -> DataFrame:
    """One alert per frame showing at least one face that matches nobody."""
    out = out_dir or run_folder(spark, "burglar_alerts")
    faces = face_identification(spark, data_dir, f"{out}/faces")
    alerts = (faces.groupBy("image_id", "camera_id", "captured_at", "frame_number").agg(
        F.count(F.lit(1)).cast("int").alias("n_faces"),
        F.count(F.when(F.col("name").isNull(), 1)).cast("int").alias("n_unknown"))
        .filter(F.col("n_unknown") > 0))
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def gallery_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list entries from enrolment photos: each photo's first face."""
    faces = (read_table(spark, data_dir, "face_detections")
             .filter((F.col("face_idx") == 0) & F.col("embedding").isNotNull())
             .select(F.col("image_id").alias("photo_id"), "embedding")
             .distinct())
    enrol = read_distinct(spark, data_dir, "enrolment")
    return enrol.join(faces, "photo_id").select(
        F.col("enrol_id").alias("gallery_id"), "name", "embedding")


def gallery_enrolment(spark: SparkSession, data_dir: str, watch_list: str | None = None
                      ) -> DataFrame:
    """Build watch-list entries from new enrolment photos and merge them into
    the watch list by gallery_id, so a re-run adds no duplicate entries.

    ``watch_list`` is the folder of the maintained watch list; a new one is
    seeded from the gallery table.  Returns the entries built.
    """
    path = watch_list or f"{run_folder(spark, 'watch_list')}/entries"
    entries = cut_lineage(gallery_entries(spark, data_dir))
    current = existing_table(spark, path, entries.schema)
    if current is None:
        current = gallery(spark, data_dir)
    merged = cut_lineage(current.join(entries.select("gallery_id"), "gallery_id", "left_anti")
                         .unionByName(entries))
    merged.write.mode("overwrite").parquet(path)
    return entries


# ------------------------------------------------------------ SQL statements

_PROBES_CTE = """
probes AS (
  SELECT DISTINCT ON (image_id, face_idx) * FROM face_detections
  WHERE image_id IN (SELECT image_id FROM camera_frames)
),
frame_info AS (
  SELECT DISTINCT ON (image_id) image_id, camera_id, captured_at FROM camera_frames
),
pairs AS (
  SELECT p.image_id, p.face_idx, g.gallery_id, g.name,
         CASE WHEN len(p.embedding) = len(g.embedding)
              THEN sqrt(list_sum(list_transform(list_zip(p.embedding, g.embedding),
                                                lambda z: (z[1] - z[2]) * (z[1] - z[2]))))
         END AS distance
  FROM probes p, gallery g
),
matches AS (SELECT * FROM pairs WHERE distance <= 0.5),
best AS (
  SELECT image_id, face_idx, min(gallery_id) AS gallery_id FROM matches GROUP BY ALL
),
named AS (
  SELECT p.*, b.gallery_id, g.name
  FROM probes p LEFT JOIN best b USING (image_id, face_idx)
       LEFT JOIN gallery g ON g.gallery_id = b.gallery_id
)
"""

FACE_MATCHES_SQL = (
    f"WITH {_PROBES_CTE} SELECT image_id, face_idx, gallery_id, distance FROM matches")
IDENTIFIED_FACES_SQL = (
    f"WITH {_PROBES_CTE} SELECT image_id, face_idx, gallery_id, name FROM named")
FLAGGED_FACES_SQL = f"""WITH {_PROBES_CTE}
SELECT image_id, face_idx, gallery_id IS NOT NULL AS known, gallery_id,
       coalesce(name, 'Burglar') AS name
FROM named
"""
UNKNOWN_FACES_SQL = f"""WITH {_PROBES_CTE}
SELECT image_id, face_idx, camera_id, captured_at
FROM named JOIN frame_info USING (image_id) WHERE gallery_id IS NULL
"""
LABELLED_BOXES_SQL = (
    f"WITH {_PROBES_CTE} SELECT image_id, face_idx, top, \"right\", bottom, \"left\", name "
    "FROM named")
NEAREST_ENTRIES_SQL = f"""WITH {_PROBES_CTE}
SELECT image_id, face_idx, CAST(rank AS INTEGER) AS rank, gallery_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id, face_idx ORDER BY distance, gallery_id)
         AS rank
  FROM pairs WHERE distance IS NOT NULL
) WHERE rank <= 3
"""
WATCHLIST_HITS_SQL = f"""WITH {_PROBES_CTE}
SELECT camera_id, CAST(captured_at AS DATE) AS day, name, count(*) AS n_faces,
       count(DISTINCT image_id) AS n_frames, min(captured_at) AS first_seen,
       max(captured_at) AS last_seen
FROM named JOIN frame_info USING (image_id)
WHERE name IS NOT NULL AND captured_at IS NOT NULL GROUP BY ALL
"""
UNKNOWN_BY_HOUR_SQL = f"""WITH {_PROBES_CTE}
SELECT camera_id, date_trunc('hour', captured_at) AS hour_start, count(*) AS n_unknown,
       count(DISTINCT image_id) AS n_frames
FROM named JOIN frame_info USING (image_id)
WHERE gallery_id IS NULL AND captured_at IS NOT NULL GROUP BY ALL
"""
RECURRING_UNKNOWN_SQL = f"""WITH RECURSIVE {_PROBES_CTE},
unknown AS (
  SELECT n.image_id, n.face_idx, n.embedding, f.camera_id,
         {{'image_id': n.image_id, 'face_idx': n.face_idx}} AS node
  FROM named n JOIN frame_info f USING (image_id)
  WHERE n.gallery_id IS NULL AND n.embedding IS NOT NULL
),
links AS (
  SELECT a.node AS src, b.node AS dst FROM unknown a, unknown b
  WHERE len(a.embedding) = len(b.embedding)
    AND sqrt(list_sum(list_transform(list_zip(a.embedding, b.embedding),
                                     lambda z: (z[1] - z[2]) * (z[1] - z[2])))) <= 0.5 -- link
),
reach(src, dst) AS (
  SELECT node, node FROM unknown
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
label AS (SELECT src AS node, min(dst) AS grp FROM reach GROUP BY src),
members AS (SELECT u.*, l.grp FROM unknown u JOIN label l USING (node))
SELECT image_id, face_idx, grp.image_id AS group_image_id, grp.face_idx AS group_face_idx,
       count(*) OVER (PARTITION BY grp) AS group_size,
       (SELECT count(DISTINCT m2.camera_id) FROM members m2 WHERE m2.grp = members.grp)
         AS n_cameras
FROM members
"""
_FRAMES_CTE = """
frames AS (
  SELECT DISTINCT ON (image_id) image_id, camera_id, captured_at, image FROM camera_frames
  WHERE image.height > 0 AND image.width > 0 AND image.nChannels > 0
    AND octet_length(image.data) = image.height::BIGINT * image.width * image.nChannels
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY camera_id
                                    ORDER BY captured_at ASC NULLS LAST, image_id)
                 AS INTEGER) AS frame_number
  FROM frames
)
"""
NUMBERED_FRAMES_SQL = (
    f"WITH {_FRAMES_CTE} SELECT camera_id, image_id, captured_at, frame_number FROM numbered")
FACE_IDENTIFICATION_SQL = f"""WITH {_PROBES_CTE}, {_FRAMES_CTE}
SELECT n.image_id, f.camera_id, f.captured_at, f.frame_number, n.face_idx, n.top, n."right",
       n.bottom, n."left", n.gallery_id, n.name
FROM named n JOIN numbered f USING (image_id)
"""
BURGLAR_ALERTS_SQL = f"""WITH {_PROBES_CTE}, {_FRAMES_CTE}
SELECT n.image_id, f.camera_id, f.captured_at, f.frame_number,
       CAST(count(*) AS INTEGER) AS n_faces,
       CAST(count(*) FILTER (WHERE n.name IS NULL) AS INTEGER) AS n_unknown
FROM named n JOIN numbered f USING (image_id)
GROUP BY ALL HAVING count(*) FILTER (WHERE n.name IS NULL) > 0
"""
GALLERY_ENTRIES_SQL = """
SELECT e.enrol_id AS gallery_id, e.name, d.embedding
FROM (SELECT DISTINCT ON (enrol_id) * FROM enrolment) e
JOIN (SELECT DISTINCT ON (image_id) image_id, embedding FROM face_detections
      WHERE face_idx = 0 AND embedding IS NOT NULL) d ON d.image_id = e.photo_id
"""
