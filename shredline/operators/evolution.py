"""Production table schemas, and schema evolution when a model changes."""

from collections.abc import Callable, Mapping

from shredline.errors import SchemaEvolutionError
from shredline.plans import Model

ETL_COLUMNS = {
    "etl_row_hash": "binary",
    "etl_created_at": "timestamp",
    "etl_updated_at": "timestamp",
}


def target_columns(model: Model) -> dict[str, str]:
    """Return the column names and Spark SQL types for a new production table."""
    return {column.name: column.spark_type for column in model.fields} | ETL_COLUMNS


def evolve_columns(
    current_schema: Mapping[str, str], model: Model, has_rows: Callable[[], bool]
) -> dict[str, str]:
    """Return the table's schema with the model's new columns added. Columns are never dropped.

    Raises:
        SchemaEvolutionError: If a column's type would change, or if a required column is added
            to a non-empty table, whose existing rows would have no value for it.
    """
    for column in model.fields:
        if current_schema.get(column.name, column.spark_type) != column.spark_type:
            raise SchemaEvolutionError(
                f"{model.name}.{column.name} is stored as {current_schema[column.name]} and cannot become "
                f"{column.spark_type}; rebuild the table or use a new column"
            )
    new_fields = [
        column for column in model.fields if column.name not in current_schema
    ]
    required_columns = [column.name for column in new_fields if not column.optional]
    if required_columns and has_rows():
        raise SchemaEvolutionError(
            f"{model.name} has rows, so these new columns must be optional: {', '.join(required_columns)}"
        )
    return {
        **current_schema,
        **{column.name: column.spark_type for column in new_fields},
    }
