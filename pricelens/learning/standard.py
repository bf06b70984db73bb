"""Export classifiers as pipelines of built-in MLlib stages that any Spark session can run without this package."""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import TERM_PATTERN
from pricelens.learning.classifier import Classifier
from pricelens.learning.encoder import collect_sorted_features
from pricelens.learning.spec import FeatureSpec

# An MLlib model holds all of its features in one process.
MAX_EXPORTED_FEATURES = 2_000_000


class _Block(NamedTuple):
    """Preprocessing for one feature block: cleaning SQL by column name, subsequent stages and output columns."""

    cleaned: dict[str, str]
    stages: list[Transformer]
    outputs: list[str]


def to_pipeline_model(spark: SparkSession, classifier: Classifier) -> PipelineModel:
    """Export a classifier and its preprocessing as a pipeline that accepts raw rows with the training columns.

    The pipeline adds MLlib's ``features``, ``rawPrediction``, ``prediction`` and, for logistic models, ``probability``.
    """
    encoder = classifier.encoder
    if encoder.size > MAX_EXPORTED_FEATURES:
        raise ValueError(
            f"An MLlib model takes {MAX_EXPORTED_FEATURES:,} features here, not {encoder.size:,}."
        )
    blocks = list(_blocks(encoder.spec, encoder.table()))
    coefficients = (
        classifier.coefficients(spark)
        .drop("feature_name")
        .toArrow()
        .sort_by("feature_index")
    )
    intercept, weights = np.split(coefficients["coefficient"].to_numpy(), [1])
    if not blocks:
        blocks, weights = [_Block({"_nothing": "0D"}, [], ["_nothing"])], np.zeros(1)

    cleaning_exprs = {
        name: sql for block in blocks for name, sql in block.cleaned.items()
    }
    stages = [stage for block in blocks for stage in block.stages]
    assembler = VectorAssembler(
        inputCols=[name for block in blocks for name in block.outputs],
        outputCol="features",
    )
    non_sql_stages = (
        stage for stage in stages if not isinstance(stage, SQLTransformer)
    )
    temp_cols = {
        *cleaning_exprs,
        *(
            name
            for stage in non_sql_stages
            for name in (stage.getInputCol(), stage.getOutputCol())
        ),
    }
    drop_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(sorted(temp_cols))}) FROM __THIS__"
    )
    return PipelineModel(
        [
            _build_sql_transformer(cleaning_exprs),
            *stages,
            assembler,
            drop_stage,
            _build_mllib_model(classifier, weights, intercept.item()),
        ]
    )


def get_shared_preprocessing(pipelines: Sequence[PipelineModel]) -> list[Transformer]:
    """Return the preprocessing stages if they are identical across all exported pipelines, otherwise an empty list."""
    first, *others = [pipeline.stages[:-1] for pipeline in pipelines] or [[]]
    return (
        first
        if all(
            len(stages) == len(first) and all(map(_alike, first, stages))
            for stages in others
        )
        else []
    )


def _alike(left: Transformer, right: Transformer) -> bool:
    param_maps = [
        {param.name: value for param, value in stage.extractParamMap().items()}
        for stage in (left, right)
    ]
    if type(left) is not type(right) or param_maps[0] != param_maps[1]:
        return False
    if not isinstance(left, CountVectorizerModel):
        return True
    # Compare in the JVM, since fetching a vocabulary into Python takes one Py4J call per term.
    vocabularies = (stage._java_obj.vocabulary() for stage in (left, right))
    return SparkSession.active()._jvm.java.util.Objects.deepEquals(*vocabularies)


def _blocks(spec: FeatureSpec, features_df: DataFrame) -> Iterator[_Block]:
    text_df, categorical_df, numeric_df = (
        features_df.filter(F.col("block") == name) for name in ("text", "cat", "num")
    )
    if len(idf := collect_sorted_features(text_df)["idf"].to_numpy()):
        lowercase_sql = f"lower(coalesce(string({_quote_identifier(spec.text)}), {_sql_string_literal(spec.missing_text)}))"
        # Use SQL because MLlib's tokenizer and n-gram stages would each convert every word to a Java string and back.
        bigrams_sql = "transform(slice(_words, 2, size(_words)), (_word, _place) -> _words[_place] || ' ' || _word)"
        stages = [
            _build_sql_transformer({"_terms": f"_words || {bigrams_sql}"}),
            _build_count_vectorizer(text_df, "token", "_terms", "_counts"),
            ElementwiseProduct(
                scalingVec=DenseVector(idf), inputCol="_counts", outputCol="_weighted"
            ),
            Normalizer(p=2.0, inputCol="_weighted", outputCol="_tfidf"),
        ]
        yield _Block(
            {
                "_words": f"regexp_extract_all({lowercase_sql}, {_sql_string_literal(TERM_PATTERN)}, 0)"
            },
            stages,
            ["_tfidf"],
        )
    if fill_values := sorted(
        categorical_df.select("source_place", "source", "fill").distinct().collect()
    ):
        # One-hot encode by counting prefixed values. Unlike an indexer, this allows empty strings and skips unseen values.
        prefixed_sql = ", ".join(
            f"'{position}=' || coalesce(string({_quote_identifier(name)}), {_sql_string_literal(fill)})"
            for position, name, fill in fill_values
        )
        vectorizer = _build_count_vectorizer(
            categorical_df, "source_place || '=' || token", "_categories", "_indicators"
        )
        yield _Block(
            {"_categories": f"array({prefixed_sql})"}, [vectorizer], ["_indicators"]
        )
    if scaling_exprs := {
        f"_number_{i}": _impute_and_scale_sql(feature)
        for i, feature in enumerate(collect_sorted_features(numeric_df).to_pylist())
    }:
        yield _Block(scaling_exprs, [], list(scaling_exprs))


def _impute_and_scale_sql(feature: dict) -> str:
    value_sql = f"try_cast({_quote_identifier(feature['source'])} AS double)"
    return f"if(abs({value_sql}) < double('inf'), {value_sql}, {feature['median']!r}D) / {feature['scale']!r}D"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _sql_string_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoding text that unescaping or variable substitution could alter."""
    return (
        f"'{value}'"
        if re.fullmatch(r"[A-Za-z0-9 +:.,-]*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def _build_sql_transformer(column_exprs: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _build_count_vectorizer(
    features_df: DataFrame, token_expr: str, input_col: str, output_col: str
) -> CountVectorizerModel:
    """Build a vectorizer for the feature tokens. The vocabulary stays in the JVM to avoid one Py4J call per token."""
    tokens_df = features_df.orderBy("feature_index").selectExpr(token_expr)
    string_encoder = getattr(
        features_df.sparkSession._jvm, "org.apache.spark.sql.Encoders"
    ).STRING()
    vocabulary = getattr(tokens_df._jdf, "as")(string_encoder).collect()
    model = CountVectorizerModel._create_from_java_class(
        "org.apache.spark.ml.feature.CountVectorizerModel", vocabulary
    )
    return model.setInputCol(input_col).setOutputCol(output_col)


def _build_mllib_model(
    classifier: Classifier, weights: np.ndarray, intercept: float
) -> Transformer:
    model_cls = (
        LogisticRegressionModel
        if classifier.setting.model == "logistic"
        else LinearSVCModel
    )
    java_class = f"org.apache.spark.ml.classification.{model_cls.__name__}"
    uid = f"price_tier_{classifier.setting.model}"
    model = model_cls._create_from_java_class(
        java_class, uid, DenseVector(weights), intercept
    )
    # MLlib predicts 1 when score > threshold, whereas a tuned classifier uses score >= threshold.
    threshold = classifier.threshold
    return (
        model
        if threshold is None
        else model.setThreshold(math.nextafter(threshold, -math.inf))
    )
