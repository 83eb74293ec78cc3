"""Tables kept in parts: whole versions for readers, and updates that touch few parts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from ledgerlens.plans import knowledge

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("word", T.StringType())])


def test_the_store_grows_where_it_lies(spark, data_root, scratch):
    folder, output = os.path.join(data_root, "sf0.001"), f"{scratch}/store"
    first = sorted(map(repr, knowledge.upsert_knowledge(spark, folder, output).collect()))
    parts = knowledge.knowledge_store(spark, output)._parts()
    assert first == sorted(map(repr, knowledge.upsert_knowledge(spark, folder, output).collect()))
    assert parts == knowledge.knowledge_store(spark, output)._parts()
    assert knowledge.index_live_catalog(spark, folder, output=output).count() == len(first) + 4
    changed = knowledge.knowledge_store(spark, output)._parts()
    assert 1 <= sum(changed[p] != parts[p] for p in parts) <= 4
