"""Type casting for cells."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, StringType

from rowtally.functions.cells import TIME_TYPES, Cell

# Match a full ISO date with an optional time. A plain cast would also accept "1980" or "1980-01-05 or so".
_ISO_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-](?:0\d|1[0-8])(?::?[0-5]\d)?)?"
_ISO_DATE = rf"\A\s*\d{{4}}-\d\d-\d\d(?:[ T]{_ISO_TIME})?\s*\z"


def same_type(left: DataType, right: DataType) -> bool:
    """Check whether two types are equal, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def convert(cell: Cell, to_type: DataType) -> Column:
    """Cast a cell using SQL semantics. Values that cannot be cast become null, even in ANSI mode."""
    if same_type(cell.type, to_type):
        return cell.value
    converted = cell.value.try_cast(to_type)
    if isinstance(cell.type, StringType) and isinstance(to_type, TIME_TYPES):
        return when(cell.value.rlike(_ISO_DATE), converted)
    return converted
