"""Looking up several columns of many rows in one dictionary.

A join for each column would move all rows once for every kind whose dictionary is too
large to broadcast. Here the rows move once, grouped by the part of the file they
lie in. Each part asks for every value it holds a single time, so what else moves is
its own small dictionary, and a value that most rows carry weighs no more than others.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"

#: A part has 2^16 rows at most, which bounds what a task holds at a time.
PART_BITS = 16


def file_part() -> Column:
    """The part that a row lies in, for rows read straight from files."""
    return F.xxhash64("_metadata.file_path", F.shiftright("_metadata.row_index", PART_BITS))


def look_up(rows: DataFrame, kinds: dict[str, str], dictionary: DataFrame) -> DataFrame:
    """``rows`` with the values of the columns in ``kinds`` replaced by what ``dictionary`` (type, key, found) has for them.

    ``kinds`` gives the type under which each column is looked up. What is not
    found becomes NULL; a key that the dictionary repeats repeats the row, as in a left
    join. ``rows`` has a column ``_part`` (see ``file_part``), which is dropped, and
    is read twice.
    """
    asked = F.array(*(F.struct(F.lit(kind).alias("type"), F.col(column).alias("key")) for column, kind in kinds.items()))
    wanted = rows.select(F.col(PART).alias("_asking"), F.inline(asked)).where("key is not null").distinct()
    answers = wanted.join(dictionary.select("type", "key", "found"), ["type", "key"])
    new_type = dictionary.schema["found"].dataType
    schema = T.StructType([T.StructField(f.name, new_type if f.name in kinds else f.dataType) for f in rows.schema if f.name != PART])

    def replaced(part: pa.Table, answers: pa.Table) -> pa.Table:
        for column, kind in kinds.items():
            known = answers.filter(pc.equal(answers["type"], kind)).select(["key", "found"]).combine_chunks()
            if pc.count_distinct(known["key"]).as_py() == known.num_rows:
                found = known["found"].take(pc.index_in(part[column], value_set=known["key"]))
            else:
                asking = pa.table({"key": part[column], "row": pa.array(range(part.num_rows), pa.int64())})
                matches = asking.join(known, "key", join_type="left outer")
                part, found = part.take(matches["row"]), matches["found"]
            part = part.set_column(part.column_names.index(column), column, found)
        return part.select(schema.names)

    return rows.groupBy(PART).cogroup(answers.groupBy("_asking")).applyInArrow(replaced, schema)
