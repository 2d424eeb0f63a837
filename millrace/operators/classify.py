"""Apply text classifiers to DataFrames.

A classifier maps a column of prompts to a column of JSON responses. Keyword rules, trained models and external
LLMs all share this interface, so jobs can use them interchangeably.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.json_values import (
    json_number,
    json_string,
    json_strings,
    json_value,
)
from millrace.functions.text import decode, fill_template, plain_text
from millrace.operators.reshape import parse_json_objects

Classifier = Callable[[Column], Column]

# Maps a batch of prompts to one response per prompt, with None where there is no response.
Model = Callable[[list[str]], Sequence[str | None]]


def make_rule_classifier(**fields: Callable[[Column], Column]) -> Classifier:
    """Build a classifier from one column expression per output field."""
    return lambda prompt: F.to_json(
        F.struct(*(rule(prompt).alias(name) for name, rule in fields.items()))
    )


def make_model_classifier(
    load_model: Callable[[], Model], batch_size: int = 64
) -> Classifier:
    """Build a classifier from a Python model, loaded once per task and called with up to ``batch_size`` prompts."""

    @F.pandas_udf(StringType())
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for prompts in batches:
            responses = []
            for start in range(0, len(prompts), batch_size):
                prompt_batch = prompts.iloc[start : start + batch_size].tolist()
                responses += [
                    response
                    for _, response in zip(
                        prompt_batch, model(prompt_batch), strict=True
                    )
                ]
            yield pd.Series(responses, dtype=object)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call or move it ahead of a filter.
    return predict.asNondeterministic()


def render_prompt(template: str) -> Column:
    """Substitute each ``{column}`` placeholder in the template. Nulls render as empty strings."""
    return fill_template(template, plain_text)


def classify(
    df: DataFrame, classifier: Classifier, template: str, response_col: str
) -> DataFrame:
    """Add the classifier's response to each row's prompt as a column. Materialize the result before reusing it."""
    prompts_df = df.withColumn("_prompt", render_prompt(template))
    return prompts_df.withColumn(response_col, classifier(F.col("_prompt"))).drop(
        "_prompt"
    )


def parse_responses(
    df: DataFrame, response_col: str, schema: StructType | str
) -> DataFrame:
    """Add one typed column per schema field, plus ``readable`` (true if the entire response is a JSON object)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = {field.name: _extract_typed_field("_reply", field) for field in schema}
    parsed_df = parse_json_objects(df, _reply=response_col)
    return parsed_df.withColumns({"readable": F.isnotnull("_reply"), **fields}).drop(
        "_reply"
    )


def _extract_typed_field(json_col: str, field: StructField) -> Column:
    if field.dataType == StringType():
        return json_string(json_col, field.name)
    if field.dataType == BooleanType():
        # Models often return booleans as quoted strings.
        return decode(
            json_value(json_col, field.name, as_type="string"),
            {"true": True, "false": False},
        )
    if isinstance(field.dataType, NumericType):
        return json_number(json_col, field.name).try_cast(field.dataType)
    if (
        isinstance(field.dataType, ArrayType)
        and field.dataType.elementType == StringType()
    ):
        return json_strings(json_col, field.name)
    return json_value(json_col, field.name, as_type=field.dataType.simpleString())
