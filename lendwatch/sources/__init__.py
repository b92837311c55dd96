"""Reading the six relations (and the form records) with declared schemas,
running caller SQL over them, and the table writers."""

from lendwatch.sources.schemas import SCHEMAS, schema_of
from lendwatch.sources.tables import Relations, read_source, load_relations, table_path

__all__ = ["SCHEMAS", "schema_of", "Relations", "read_source", "load_relations", "table_path"]
