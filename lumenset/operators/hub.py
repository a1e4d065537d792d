"""Operators over hub sample tables: positions, file names, class names and profiles.

A sample row has an image cell ``struct<bytes, path>``, an optional integer
class column (``label`` or ``genre``), and optional detection annotations
``objects`` as parallel lists. Class names live in ``hub_features``: one
names list per (repo, config, feature). Name lists are bounded lookups and are
joined by size; everything else is a narrow projection or an
aggregation keyed by dataset configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenset.functions.boxes import is_four_numbers
from lumenset.functions.codec import picture_size, register_codec
from lumenset.functions.headers import image_format, image_mode, image_size
from lumenset.functions.paths import generated_filename, has_kept_extension, is_unsafe_name

from lumenset.operators.positions import first_n_by

CONFIG_KEY = ["repo_id", "config_name"]
POSITION_KEY = ["split_rank", "source_file", "row_index"]
ROW_KEY = ["repo_id", "config_name", "split", "source_file", "row_index"]
STANDARD_SPLITS = ("train", "validation", "test")
CATEGORY_FEATURE = "objects.category"
LABEL_COLUMNS = ("label", "genre")
UNKNOWN_CATEGORY = "Unknown"
ON_ERROR = ("fail", "null")


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def select_config(samples: DataFrame, repo_id: str, config_name: str, splits: list[str] | None = None) -> DataFrame:
    out = samples.where((F.col("repo_id") == repo_id) & (F.col("config_name") == config_name))
    if splits is not None:
        out = out.where(F.col("split").isin(list(splits)))
    return out


# -- positions ----------------------------------------------------------------


def with_split_rank(samples: DataFrame) -> DataFrame:
    """Adds ``split_rank``: train 0, validation 1, test 2, other split names 3, 4, ... ascending per config."""
    others = samples.select(*CONFIG_KEY, "split").where(~F.col("split").isin(*STANDARD_SPLITS)).distinct()
    ranked = others.select(
        *CONFIG_KEY,
        F.col("split"),
        (F.row_number().over(Window.partitionBy(*CONFIG_KEY).orderBy("split")) + 2).alias("_other_rank"),
    )
    standard = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).when(F.col("split") == "test", 2)
    joined = samples.join(ranked, [*CONFIG_KEY, "split"], "left")
    return joined.select(
        *samples.columns,
        F.coalesce(standard, F.col("_other_rank")).cast("int").alias("split_rank"),
    )


def first_n(samples: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` rows of one configuration in position order (split rank, file, row index)."""
    ranked = samples if "split_rank" in samples.columns else with_split_rank(samples)
    out = first_n_by(ranked, n, POSITION_KEY)
    return out if "split_rank" in samples.columns else out.drop("split_rank")


def split_manifest(samples: DataFrame, label_col: str) -> DataFrame:
    """Each row's image path copied unchanged to ``image_filename``, with its split and label."""
    return samples.select(
        "split", "source_file", "row_index", F.col("image.path").alias("image_filename"), F.col(label_col).alias("label")
    )


# -- file names ---------------------------------------------------------------


def assign_filenames(samples: DataFrame) -> DataFrame:
    """Adds ``kept`` and ``image_filename``: the path itself when its extension is kept, else a stable generated name."""
    path = F.col("image.path")
    kept = has_kept_extension(path)
    name = F.when(kept, path).otherwise(generated_filename(*[F.col(c) for c in ROW_KEY]))
    return samples.withColumn("kept", kept).withColumn("image_filename", name)


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 over every column of a sample row; equal rows give equal fingerprints.

    Image bytes are hashed on their own and only their digest enters the row
    serialization, so no large string is built.
    """
    parts = []
    for c in df.columns:
        if c == "image":
            parts.append(F.to_json(F.struct(F.col("image.path").alias("p"), F.sha2(F.col("image.bytes"), 256).alias("b"))))
        elif c in ("kept", "image_filename", "split_rank"):
            continue
        else:
            parts.append(F.to_json(F.struct(F.col(c).alias("v"))))
    return F.sha2(F.concat_ws("\u001e", *parts), 256)


def filename_collisions(samples: DataFrame) -> DataFrame:
    """Kept file names that two different rows of one configuration would both be exported under."""
    named = assign_filenames(samples)
    fp = row_fingerprint(samples)
    return (
        named.where(F.col("kept"))
        .select(*CONFIG_KEY, "image_filename", "split", fp.alias("_fp"))
        .groupBy(*CONFIG_KEY, "image_filename")
        .agg(F.count_distinct("_fp").alias("rows"), F.sort_array(F.collect_set("split")).alias("splits"))
        .where(F.col("rows") >= 2)
    )


# -- class names --------------------------------------------------------------


def names_for(features: DataFrame, feature: str) -> DataFrame:
    """``(repo_id, config_name, names)`` of one feature, ready for a broadcast join."""
    return (
        features.where(F.col("feature") == feature).select(*CONFIG_KEY, F.col("names").alias("_names"))
    )


def name_at(index: Column, names: Column, on_error: str, what: str) -> Column:
    ok = names.isNotNull() & index.isNotNull() & (index >= 0) & (index < F.size(names))
    value = F.get(names, index.cast("int"))
    if on_error == "fail":
        return F.when(ok, value).otherwise(
            F.raise_error(F.concat(F.lit(f"{what} out of range: "), F.coalesce(index.cast("string"), F.lit("null"))))
        )
    return F.when(ok, value)


def decode_class_labels(
    samples: DataFrame, features: DataFrame, label_col: str, on_error: str = "fail", keep_all: bool = False
) -> DataFrame:
    """Adds ``label_name`` = names[label] (0-based) for rows whose label column is not null.

    With ``keep_all``, rows with a null label are kept with a null name.
    """
    _check_on_error(on_error)
    names = names_for(features, label_col)
    rows = samples if keep_all else samples.where(F.col(label_col).isNotNull())
    joined = rows.join(names, CONFIG_KEY, "left")
    value = F.col(label_col)
    decoded = F.when(value.isNotNull(), name_at(value, F.col("_names"), on_error, "class label"))
    return joined.withColumn("label_name", decoded).drop("_names")


def detect_index_base(samples: DataFrame, key: list[str] = CONFIG_KEY) -> DataFrame:
    """Per configuration (or other ``key``) with objects: 'zero' if id 0 occurs, 'one' if ids are exactly 1..max, else 'unclear'.

    Ids are made distinct per configuration first (exact), so the verdict
    reads only the category lists and never image bytes.
    """
    ids = (
        samples.where(F.col("objects").isNotNull())
        .select(*key, F.explode_outer("objects.category").alias("cid"))
        .distinct()
    )
    agg = ids.groupBy(*key).agg(
        F.count("cid").alias("distinct_ids"),
        F.min("cid").alias("min_id"),
        F.max("cid").alias("max_id"),
        F.max(F.col("cid") == 0).alias("_has_zero"),
    )
    verdict = (
        F.when(F.coalesce(F.col("_has_zero"), F.lit(False)), F.lit("zero"))
        .when((F.col("min_id") == 1) & (F.col("max_id") == F.col("distinct_ids")), F.lit("one"))
        .otherwise(F.lit("unclear"))
    )
    return agg.select(*key, verdict.alias("verdict"), "distinct_ids", "min_id", "max_id")


def effective_category_names(names: Column, verdict: Column) -> Column:
    """The box name list, with 'Unknown' put first when the ids look 1-based."""
    return F.when(verdict == "one", F.concat(F.array(F.lit(UNKNOWN_CATEGORY)), names)).otherwise(names)


def decode_object_categories(
    samples: DataFrame,
    features: DataFrame,
    on_error: str = "fail",
    verdicts: DataFrame | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Adds ``category_name``: one name per element of ``objects.category``; null without a names list.

    ``verdicts`` defaults to :func:`detect_index_base` over the same rows.
    Rows without objects are dropped unless ``keep_all``, which keeps them
    with a null ``category_name``.
    """
    _check_on_error(on_error)
    rows = samples if keep_all else samples.where(F.col("objects").isNotNull())
    verdicts = detect_index_base(rows) if verdicts is None else verdicts
    names = names_for(features, CATEGORY_FEATURE)
    v = verdicts.select(*CONFIG_KEY, F.col("verdict").alias("_verdict"))
    joined = rows.join(names, CONFIG_KEY, "left").join(v, CONFIG_KEY, "left")
    eff = effective_category_names(F.col("_names"), F.col("_verdict"))
    decoded = F.when(
        eff.isNotNull(),
        F.transform(F.col("objects.category"), lambda i: name_at(i, eff, on_error, "box category")),
    )
    return joined.withColumn("category_name", decoded).drop("_names", "_verdict")


def hub_class_balance(samples: DataFrame, features: DataFrame) -> DataFrame:
    """Samples per (repo, config, split, label column, decoded class name); bad labels give a null name."""
    rows = samples.where(F.col("label").isNotNull() | F.col("genre").isNotNull()).select(
        *CONFIG_KEY,
        "split",
        F.when(F.col("label").isNotNull(), F.lit("label")).otherwise(F.lit("genre")).alias("label_column"),
        F.coalesce(F.col("label"), F.col("genre")).alias("_value"),
    )
    names = (
        features.where(F.col("feature").isin(*LABEL_COLUMNS)).select(
            *CONFIG_KEY, F.col("feature").alias("label_column"), F.col("names").alias("_names")
        )
    )
    joined = rows.join(names, [*CONFIG_KEY, "label_column"], "left")
    return (
        joined.withColumn("label_name", name_at(F.col("_value"), F.col("_names"), "null", "class label"))
        .groupBy(*CONFIG_KEY, "split", "label_column", "label_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hub_category_counts(samples: DataFrame, features: DataFrame) -> DataFrame:
    """Boxes and samples per (repo, config, decoded category name), for configurations with a names list.

    Each row first reduces its own list to (name, occurrences), so the
    shuffle carries one entry per distinct name per sample.
    """
    decoded = decode_object_categories(samples, features, on_error="null").where(F.col("category_name").isNotNull())
    per_row = decoded.select(
        *CONFIG_KEY,
        F.transform(
            F.array_distinct("category_name"),
            lambda n: F.struct(
                n.alias("name"),
                F.size(F.filter("category_name", lambda x: F.equal_null(x, n))).alias("n"),
            ),
        ).alias("_counts"),
    )
    return (
        per_row.select(*CONFIG_KEY, F.explode("_counts").alias("c"))
        .groupBy(*CONFIG_KEY, F.col("c.name").alias("category_name"))
        .agg(F.sum("c.n").cast("bigint").alias("boxes"), F.count(F.lit(1)).alias("samples"))
    )


# -- profiles -----------------------------------------------------------------


def hub_split_counts(samples: DataFrame) -> DataFrame:
    """Rows, positions, repeats, labelled rows, rows with objects, boxes and rows with bytes per split."""
    fp = row_fingerprint(samples)
    bbox_len = F.when(F.col("objects.bbox").isNotNull(), F.size("objects.bbox")).otherwise(0)
    labelled = (F.col("label") >= 0) | (F.col("genre") >= 0)
    return (
        samples.select(
            *CONFIG_KEY,
            "split",
            F.struct("source_file", "row_index").alias("_pos"),
            fp.alias("_fp"),
            F.coalesce(labelled, F.lit(False)).alias("_labelled"),
            F.col("objects").isNotNull().alias("_with_objects"),
            F.when(F.col("objects").isNotNull(), bbox_len).otherwise(0).alias("_boxes"),
            F.col("image.bytes").isNotNull().alias("_with_bytes"),
        )
        .groupBy(*CONFIG_KEY, "split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_pos").alias("positions"),
            F.count_distinct("_fp").alias("_distinct_rows"),
            F.count(F.when(F.col("_labelled"), 1)).alias("labelled"),
            F.count(F.when(F.col("_with_objects"), 1)).alias("with_objects"),
            F.sum("_boxes").cast("bigint").alias("boxes"),
            F.count(F.when(F.col("_with_bytes"), 1)).alias("with_bytes"),
        )
        .select(
            *CONFIG_KEY,
            "split",
            "rows",
            "positions",
            (F.col("rows") - F.col("_distinct_rows")).alias("repeated"),
            "labelled",
            "with_objects",
            "boxes",
            "with_bytes",
        )
    )


def with_header_facts(samples: DataFrame) -> DataFrame:
    """Adds ``format``, ``mode``, ``width`` and ``height`` read from the image bytes' header."""
    b = F.col("image.bytes")
    fmt = image_format(b)
    out = samples.withColumn("format", fmt)
    register_codec(samples.sparkSession)
    by_codec = F.col("format").isin("jpeg", "tiff")
    w, h = (F.when(by_codec, decoded).otherwise(read) for decoded, read in zip(picture_size(b), image_size(b, F.col("format")), strict=True))
    return out.withColumn("mode", image_mode(b, F.col("format"))).withColumn("width", w).withColumn("height", h)


def image_format_stats(samples: DataFrame) -> DataFrame:
    """Rows and size ranges per (repo, real file format, colour mode)."""
    return (
        with_header_facts(samples.select("repo_id", "image"))
        .groupBy("repo_id", "format", "mode")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("width").alias("min_width"),
            F.max("width").alias("max_width"),
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
        )
    )


def boxes_out_of_bounds(samples: DataFrame) -> DataFrame:
    """Boxes with no area or reaching outside the picture's real size (from its header)."""
    facts = with_header_facts(samples.select(*ROW_KEY, "image", "objects")).where(
        F.col("width").isNotNull() & F.col("height").isNotNull()
    )
    boxes = facts.select(
        *ROW_KEY,
        F.col("width").alias("image_width"),
        F.col("height").alias("image_height"),
        F.posexplode("objects.bbox").alias("box_index", "bbox"),
    )
    x, y, w, h = (F.get(F.col("bbox"), i) for i in range(4))
    outside = (w <= 0) | (h <= 0) | (x < 0) | (y < 0) | (x + w > F.col("image_width")) | (y + h > F.col("image_height"))
    return boxes.where(is_four_numbers(F.col("bbox")) & outside).select(
        *ROW_KEY, F.col("box_index").cast("int"), "image_width", "image_height", "bbox"
    )


# -- annotations --------------------------------------------------------------


def image_annotations(prepared: DataFrame) -> DataFrame:
    """The flat image annotation table: one file name and class name per prepared row."""
    return prepared.select(F.col("image_filename").alias("filename"), F.col("label_name").alias("label"))


def object_annotations(prepared: DataFrame, on_error: str = "fail") -> DataFrame:
    """One row per box of each prepared row, paired with its category name up to the shorter list."""
    _check_on_error(on_error)
    bbox = F.col("objects.bbox")
    names = F.col("category_name")
    usable = F.col("objects").isNotNull() & bbox.isNotNull() & names.isNotNull()
    pairs = F.slice(F.arrays_zip(bbox.alias("b"), names.alias("n")), 1, F.least(F.size(bbox), F.size(names)))
    exploded = prepared.where(usable).select("image_filename", F.explode(pairs).alias("p"))
    box = F.col("p.b")
    ok = is_four_numbers(box)
    if on_error == "fail":
        guard = F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("a box does not have exactly four numbers")))
    else:
        guard = ok
    return exploded.select(
        F.col("image_filename").alias("filename"),
        *[F.when(guard, F.get(box, i)).alias(c) for i, c in enumerate(("col_x", "row_y", "width", "height"))],
        F.col("p.n").alias("label"),
    )


# Reference SQL (DuckDB dialect) over views named like the tables.
# Placeholders in braces stand for SQL expressions giving the parameter.

_SPLIT_RANK = """
CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 WHEN 'test' THEN 2 ELSE
  2 + dense_rank() OVER (PARTITION BY repo_id, config_name,
                         split IN ('train', 'validation', 'test') ORDER BY split) END
"""

_KEPT = """(image.path IS NOT NULL AND (lower(image.path) LIKE '%.jpg' OR lower(image.path) LIKE '%.jpeg'
  OR lower(image.path) LIKE '%.png' OR lower(image.path) LIKE '%.gif' OR lower(image.path) LIKE '%.bmp'
  OR lower(image.path) LIKE '%.tiff'))"""

_GENERATED = """sha256(concat_ws(chr(31),
  coalesce('v' || repo_id, 'n'), coalesce('v' || config_name, 'n'), coalesce('v' || split, 'n'),
  coalesce('v' || source_file, 'n'), coalesce('v' || CAST(row_index AS VARCHAR), 'n'))) || '.jpg'"""

ASSIGN_FILENAMES_SQL = f"""
SELECT repo_id, config_name, split, source_file, row_index, coalesce({_KEPT}, false) AS kept,
       CASE WHEN {_KEPT} THEN image.path ELSE {_GENERATED} END AS image_filename
FROM hub_samples
"""

FILENAME_COLLISIONS_SQL = f"""
SELECT repo_id, config_name, image.path AS image_filename,
       count(DISTINCT (repo_id, config_name, split, source_file, row_index, image, label, genre, objects)) AS rows,
       list_sort(list(DISTINCT split)) AS splits
FROM hub_samples WHERE {_KEPT}
GROUP BY ALL HAVING rows >= 2
"""

DETECT_INDEX_BASE_SQL = """
WITH ids AS (
  SELECT DISTINCT repo_id, config_name, unnest(objects.category) AS cid
  FROM hub_samples WHERE objects IS NOT NULL
),
cfg AS (SELECT DISTINCT repo_id, config_name FROM hub_samples WHERE objects IS NOT NULL),
agg AS (
  SELECT cfg.repo_id, cfg.config_name, count(ids.cid) AS distinct_ids, min(ids.cid) AS min_id,
         max(ids.cid) AS max_id, coalesce(bool_or(ids.cid = 0), false) AS has_zero
  FROM cfg LEFT JOIN ids USING (repo_id, config_name) GROUP BY ALL
)
SELECT repo_id, config_name,
       CASE WHEN has_zero THEN 'zero'
            WHEN min_id = 1 AND max_id = distinct_ids THEN 'one' ELSE 'unclear' END AS verdict,
       distinct_ids, min_id, max_id
FROM agg
"""

DECODE_CLASS_LABELS_SQL = """
SELECT s.repo_id, s.config_name, s.split, s.source_file, s.row_index, s.{label_col} AS label,
       CASE WHEN s.{label_col} >= 0 AND s.{label_col} < len(f.names) THEN f.names[s.{label_col} + 1] END AS label_name
FROM hub_samples s
LEFT JOIN hub_features f ON f.repo_id = s.repo_id AND f.config_name = s.config_name AND f.feature = '{label_col}'
WHERE s.{label_col} IS NOT NULL
"""

DECODE_OBJECT_CATEGORIES_SQL = f"""
WITH v AS ({DETECT_INDEX_BASE_SQL}),
n AS (
  SELECT f.repo_id, f.config_name,
         CASE WHEN v.verdict = 'one' THEN list_prepend('Unknown', f.names) ELSE f.names END AS names
  FROM hub_features f LEFT JOIN v USING (repo_id, config_name)
  WHERE f.feature = 'objects.category'
)
SELECT s.repo_id, s.config_name, s.split, s.source_file, s.row_index, s.objects.category AS category,
       CASE WHEN n.names IS NOT NULL THEN
         list_transform(s.objects.category,
                        lambda i: CASE WHEN i >= 0 AND i < len(n.names) THEN n.names[i + 1] END)
       END AS category_name
FROM hub_samples s LEFT JOIN n USING (repo_id, config_name)
WHERE s.objects IS NOT NULL
"""

HUB_SPLIT_COUNTS_SQL = """
SELECT repo_id, config_name, split, count(*) AS rows,
       count(DISTINCT (source_file, row_index)) AS positions,
       count(*) - count(DISTINCT (repo_id, config_name, split, source_file, row_index, image, label, genre, objects))
         AS repeated,
       count(*) FILTER (WHERE label >= 0 OR genre >= 0) AS labelled,
       count(*) FILTER (WHERE objects IS NOT NULL) AS with_objects,
       coalesce(sum(CASE WHEN objects IS NOT NULL THEN coalesce(len(objects.bbox), 0) ELSE 0 END), 0) AS boxes,
       count(*) FILTER (WHERE image.bytes IS NOT NULL) AS with_bytes
FROM hub_samples GROUP BY ALL
"""

HUB_CLASS_BALANCE_SQL = """
WITH r AS (
  SELECT repo_id, config_name, split,
         CASE WHEN label IS NOT NULL THEN 'label' ELSE 'genre' END AS label_column,
         coalesce(label, genre) AS v
  FROM hub_samples WHERE label IS NOT NULL OR genre IS NOT NULL
)
SELECT r.repo_id, r.config_name, r.split, r.label_column,
       CASE WHEN r.v >= 0 AND r.v < len(f.names) THEN f.names[r.v + 1] END AS label_name,
       count(*) AS rows
FROM r LEFT JOIN hub_features f
  ON f.repo_id = r.repo_id AND f.config_name = r.config_name AND f.feature = r.label_column
GROUP BY ALL
"""

HUB_CATEGORY_COUNTS_SQL = f"""
WITH d AS ({DECODE_OBJECT_CATEGORIES_SQL}),
per AS (
  SELECT repo_id, config_name, row_number() OVER () AS rid, unnest(category_name) AS category_name
  FROM d WHERE category_name IS NOT NULL
)
SELECT repo_id, config_name, category_name, count(*) AS boxes, count(DISTINCT rid) AS samples
FROM per GROUP BY ALL
"""

SPLIT_MANIFEST_SQL = """
SELECT split, source_file, row_index, image.path AS image_filename, {label_col} AS label
FROM hub_samples WHERE repo_id = {repo_id} AND config_name = {config_name}
"""

FIRST_N_SAMPLES_SQL = f"""
SELECT split, source_file, row_index, label FROM (
  SELECT *, row_number() OVER (ORDER BY split_rank, source_file, row_index) AS pos FROM (
    SELECT *, {_SPLIT_RANK} AS split_rank FROM hub_samples
    WHERE repo_id = {{repo_id}} AND config_name = {{config_name}}
  )
) WHERE pos <= {{n}}
"""


# -- validation ---------------------------------------------------------------

SAMPLE_PROBLEMS = (
    "no_image_bytes",
    "undecodable_image",
    "label_out_of_range",
    "category_out_of_range",
    "box_arity",
    "length_mismatch",
    "name_collision",
    "unsafe_name",
)


def sample_problems(samples: DataFrame, features: DataFrame, decodes: Column | None = None) -> DataFrame:
    """Each sample row with ``problem``: one output row per (row, problem); clean rows give nothing.

    ``decodes`` is a boolean column telling whether ``image.bytes`` decodes;
    when omitted, undecodable pictures are not checked.
    """
    named = assign_filenames(samples).withColumn("_fp", row_fingerprint(samples))
    collisions = (
        named.groupBy(*CONFIG_KEY, "image_filename")
        .agg(F.count_distinct("_fp").alias("_variants"))
        .where(F.col("_variants") > 1)
        .select(*CONFIG_KEY, "image_filename", F.lit(True).alias("_collides"))
    )
    verdicts = detect_index_base(samples).select(*CONFIG_KEY, F.col("verdict").alias("_verdict"))
    label_names = names_for(features, "label").withColumnRenamed("_names", "_label_names")
    genre_names = names_for(features, "genre").withColumnRenamed("_names", "_genre_names")
    box_names = names_for(features, CATEGORY_FEATURE).withColumnRenamed("_names", "_box_names")
    rows = (
        named.join(collisions, [*CONFIG_KEY, "image_filename"], "left")
        .join(label_names, CONFIG_KEY, "left")
        .join(genre_names, CONFIG_KEY, "left")
        .join(box_names, CONFIG_KEY, "left")
        .join(verdicts, CONFIG_KEY, "left")
    )

    def out_of_range(value: Column, names: Column) -> Column:
        return value.isNotNull() & (names.isNull() | (value < 0) | (value >= F.size(names)))

    eff = effective_category_names(F.col("_box_names"), F.col("_verdict"))
    category = F.col("objects.category")
    bbox = F.col("objects.bbox")
    has_bytes = F.col("image").isNotNull() & F.col("image.bytes").isNotNull()
    checks = {
        "no_image_bytes": ~has_bytes,
        "undecodable_image": has_bytes & ~decodes if decodes is not None else F.lit(False),
        "label_out_of_range": out_of_range(F.col("label"), F.col("_label_names"))
        | out_of_range(F.col("genre"), F.col("_genre_names")),
        "category_out_of_range": eff.isNotNull()
        & F.coalesce(F.exists(category, lambda i: i.isNull() | (i < 0) | (i >= F.size(eff))), F.lit(False)),
        "box_arity": F.coalesce(F.exists(bbox, lambda b: ~is_four_numbers(b)), F.lit(False)),
        "length_mismatch": F.col("objects").isNotNull()
        & (F.coalesce(F.size(bbox), F.lit(0)) != F.coalesce(F.size(category), F.lit(0))),
        "name_collision": F.coalesce(F.col("_collides"), F.lit(False)),
        "unsafe_name": F.col("kept") & is_unsafe_name(F.col("image_filename")),
    }
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return rows.select(*samples.columns, F.explode(F.filter(flags, lambda p: p.isNotNull())).alias("problem"))


def reconcile_with_store(exported: DataFrame, store_images: DataFrame, dataset_id: str | None = None) -> DataFrame:
    """For each exported file name, how many store images came from a file of that name.

    The whole name counts, folders included: ``train/1.jpg`` has arrived when an upload's path ends in
    ``/train/1.jpg``. Give the ``dataset_id`` of the upload to leave other datasets out. Uploads are
    reduced to one row per end of a path before the join, so a name shared by very many uploads is
    never a hot join key. ``exported`` needs ``repo_id, config_name, image_filename``.
    """
    uploads = store_images.where(F.col("original_uri").isNotNull())
    if dataset_id is not None:
        uploads = uploads.where(F.col("dataset_id") == dataset_id)
    parts = F.split(F.trim(F.col("original_uri")), "/")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), "/"))
    uploaded = uploads.select(F.explode(ends).alias("_name")).groupBy("_name").agg(F.count(F.lit(1)).alias("store_images"))
    names = exported.select(*CONFIG_KEY, "image_filename", F.col("image_filename").alias("_name"))
    return names.join(uploaded, "_name", "left").select(
        *CONFIG_KEY,
        "image_filename",
        F.coalesce(F.col("store_images"), F.lit(0)).alias("store_images"),
        F.col("store_images").isNotNull().alias("arrived"),
    )
