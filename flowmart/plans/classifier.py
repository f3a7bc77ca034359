"""Attack classifier: learn attack flows from the flow features, train on earlier days, score the last.

Spark ML does the work: string features are indexed, numeric text fields are
parsed where they look like numbers (a missing or other value becomes -1), and a
random forest is grown with Spark's distributed tree learner. The split is by
time: every flow before the start of the last UTC day present trains the
model, and every flow of that day is scored. ``label`` and ``attack_cat`` are
never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.functions.epoch import SECONDS_PER_DAY
from flowmart.operators.cleaning import DECIMAL_TEXT, TYPED_FLOW_COLUMNS
from flowmart.sources.flows import sql_string

# Numeric fields of a flow record used as features.
NUMERIC_FEATURES: tuple[str, ...] = (
    "dur", "sbytes", "dbytes", "sttl", "dttl", "sloss", "dloss", "sload", "dload", "spkts", "dpkts",
    "swin", "dwin", "smeansz", "dmeansz", "trans_depth", "res_bdy_len", "sjit", "djit", "sintpkt",
    "dintpkt", "tcprtt", "synack", "ackdat", "is_sm_ips_ports", "ct_state_ttl", "ct_flw_http_mthd",
    "is_ftp_login", "ct_ftp_cmd", "ct_srv_src", "ct_srv_dst", "ct_dst_ltm", "ct_src_ltm",
    "ct_src_dport_ltm", "ct_dst_sport_ltm", "ct_dst_src_ltm",
)

# Text fields of a flow record used as categorical features.
CATEGORICAL_FEATURES: tuple[str, ...] = ("proto", "state", "service")


def flow_features(flows: DataFrame) -> DataFrame:
    """Feature columns of cleaned flows plus ``target`` (1.0 for an attack; a NULL label is 0)."""
    def number(c: str) -> str:
        if c in TYPED_FLOW_COLUMNS:
            return f"CAST(`{c}` AS DOUBLE)"
        # Only number-shaped text is cast, so text such as a lone space costs no failed cast.
        return f"CASE WHEN `{c}` RLIKE {sql_string(DECIMAL_TEXT)} THEN try_cast(trim(`{c}`) AS DOUBLE) END"

    numeric = [F.coalesce(F.expr(number(c)), F.lit(-1.0)).alias(f"f_{c}") for c in NUMERIC_FEATURES]
    categorical = [F.coalesce(F.col(c), F.lit("<none>")).alias(f"c_{c}") for c in CATEGORICAL_FEATURES]
    target = F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("target")
    return flows.select("stime", *numeric, *categorical, target)


def attack_pipeline(num_trees: int = 20, max_depth: int = 8, seed: int = 7) -> Pipeline:
    indexer = StringIndexer(
        inputCols=[f"c_{c}" for c in CATEGORICAL_FEATURES], outputCols=[f"i_{c}" for c in CATEGORICAL_FEATURES], handleInvalid="keep"
    )
    # The sum drops the note that these are categories, so a tree splits them by rank of frequency, however many there are.
    ranks = SQLTransformer(
        statement=f"SELECT *, {', '.join(f'i_{c} + 0.0D AS r_{c}' for c in CATEGORICAL_FEATURES)} FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=[f"f_{c}" for c in NUMERIC_FEATURES] + [f"r_{c}" for c in CATEGORICAL_FEATURES],
        outputCol="features",
    )
    forest = RandomForestClassifier(
        labelCol="target", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, maxBins=64, seed=seed
    )
    return Pipeline(stages=[indexer, ranks, assembler, forest])


def last_day_start(flows: DataFrame) -> float | None:
    """Start (epoch seconds) of the last UTC day with a flow, or None without times."""
    latest = flows.agg(F.max("stime")).first()[0]
    return None if latest is None else float((int(latest) // SECONDS_PER_DAY) * SECONDS_PER_DAY)


def evaluate(predictions: DataFrame) -> DataFrame:
    """One row: scored rows, accuracy, attack recall and attack precision of ``prediction`` vs ``target``.

    A rate over no rows is NULL.
    """
    hit = F.col("prediction") == F.col("target")
    tp = F.count_if((F.col("prediction") == 1.0) & (F.col("target") == 1.0))
    return predictions.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.try_divide(F.count_if(hit), F.count(F.lit(1))).alias("accuracy"),
        F.try_divide(tp, F.count_if(F.col("target") == 1.0)).alias("attack_recall"),
        F.try_divide(tp, F.count_if(F.col("prediction") == 1.0)).alias("attack_precision"),
    ).select(
        "scored_rows",
        F.col("accuracy").cast("double"),
        F.col("attack_recall").cast("double"),
        F.col("attack_precision").cast("double"),
    )


def train_and_score(flows: DataFrame, model_path: str, predictions_path: str) -> DataFrame:
    """Fit on flows before the last day, store the model and one prediction per scored flow; return metrics."""
    cutoff = last_day_start(flows)
    features = flow_features(flows.where(F.col("stime").isNotNull()))
    if cutoff is None:
        return evaluate(features.limit(0).withColumn("prediction", F.lit(0.0)))
    model = attack_pipeline().fit(features.where(F.col("stime") < cutoff))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(features.where(F.col("stime") >= cutoff))
    scored.select("stime", "target", "prediction", "probability").write.mode("errorifexists").parquet(predictions_path)
    return evaluate(flows.sparkSession.read.parquet(predictions_path))
