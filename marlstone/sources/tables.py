"""Input tables, each stored in the data directory as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Fixed dimensions of the data model.
TERM_COUNT = 1256
CLASS_COUNT = 10
EMBEDDING_SIZE = 50

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at bigint",
    "titles": "item_id bigint, title string",
    "population": "area_id bigint, census_year int, level_1 string, level_2 string, head_count string",
    "landed_lines": "file_id bigint, file_kind string, line_no bigint, line_text string",
    "faults": """
        fault_no bigint, status string, msn int, creation_date string, product_type string,
        disposition string, factory_code string, category string, side string,
        frame_from double, frame_to string, cross_from double, cross_to double,
        fault_code_group string, fault_code string, fault_code_description string,
        cause_code_group string, cause_code string, cause_code_description string""",
    "products": """
        product_id string, target_label int, item_name string, product_description string,
        product_group_type string, item_package_weight double, list_price double,
        batteries_included boolean, batteries_required boolean, item_classification string""",
    "reviews": """
        review_id bigint, review_text string, summary string, verified boolean, review_time bigint,
        rating double, log_votes double, is_positive int, human_tag int""",
    "lexicon": """
        word string, pos_tag string,
        lemmas struct<adjective: string, verb: string, noun: string, adverb: string>,
        is_stop boolean, is_negation boolean""",
    "word_vectors": "word string, embedding array<float>",
    "term_docs": "doc_id bigint, terms array<struct<term_id: int, weight: double>>, class_label int",
    "deliveries": """
        delivery_id bigint, bad_weather double, is_rush_hour double, km_distance double,
        urban_address double, late double""",
    "model_scores": """
        case_id bigint, task string, model_name string, actual double, score double,
        class_probs array<double>""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
