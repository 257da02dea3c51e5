"""A search index for tests: a Spark data source that keeps one file per document id in a folder."""

from __future__ import annotations

import os
import pickle

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage


class FakeIndex(DataSource):
    @classmethod
    def name(cls):
        return "fake_index"

    def reader(self, schema):
        return Reader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite):
        return Writer(dict(self.options))


class Reader(DataSourceReader):
    def __init__(self, folder, columns):
        self.folder, self.columns = folder, columns

    def read(self, partition):
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name), "rb") as file:
                document = pickle.load(file)
            yield tuple(document.get(column) for column in self.columns)


class Writer(DataSourceWriter):
    def __init__(self, options):
        self.folder, self.key, self.operation = options["path"], options["es.mapping.id"], options["es.write.operation"]

    def write(self, rows):
        os.makedirs(self.folder, exist_ok=True)
        for row in rows:
            path = os.path.join(self.folder, str(row[self.key]))
            if self.operation == "delete":
                os.remove(path)
            else:
                with open(path, "wb") as file:
                    pickle.dump(row.asDict(), file)
        return WriterCommitMessage()
