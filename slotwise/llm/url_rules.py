"""URL filter over a sorted digest array.

Rules (a host with a path prefix, such as ``example.com/en/``) are stored in
one file: their 64-bit xxHash keys in ascending order, and the full strings.
Every executor gets the file from Spark and memory-maps it, so its size is
bounded by disk, not memory. A batch of URLs is probed with one vectorised
binary search, and the stored string is compared before a hit counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.storage import documents, shared_folder

#: Rules in the order verdict, host and path prefix.
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Verdict for URLs that no rule fits.
DEFAULT_VERDICT = "allow"


def write_digest_file(spark: SparkSession, rules: list[tuple[str, str]]) -> str:
    """Write the rules' digest file to the shared folder and hand it to all executors; returns its name.

    Layout: rule count, number of distinct path lengths and most labels of a
    rule's host (int64), those lengths, the sorted keys (uint64), string ends (int64), verdicts (int8; 1
    blocks) and the strings.
    """
    ordered = sorted({rule: verdict for verdict, rule in rules}.items(), key=lambda r: xxhash.xxh64_intdigest(r[0].encode()))
    texts = [rule.encode() for rule, _ in ordered]
    lengths = sorted({len(text) - text.index(b"/") for text in texts})
    labels = max((text[: text.index(b"/")].count(b".") + 1 for text in texts), default=0)
    content = b"".join([
        np.array([len(texts), len(lengths), labels, *lengths], np.int64).tobytes(),
        np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64).tobytes(),
        np.cumsum([len(text) for text in texts], dtype=np.int64).tobytes(),
        np.array([verdict == "block" for _, verdict in ordered], np.int8).tobytes(),
        *texts,
    ])
    folder = shared_folder(spark, "url-rules")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{folder.rsplit('/', 1)[-1]}.bin")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(str(path))
    return path.getName()


class DigestFile:
    """A memory-mapped digest file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, kinds, self.most_labels = data[:24].view(np.int64).tolist()
        at = 24 + 8 * kinds
        self.path_lengths = data[24:at].view(np.int64).tolist()
        self.keys = data[at : at + 8 * n].view(np.uint64)
        self.ends = data[at + 8 * n : at + 16 * n].view(np.int64)
        self.blocks = data[at + 16 * n : at + 17 * n]
        self.texts = data[at + 17 * n :]

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """The rule number of each candidate string, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        place = np.searchsorted(self.keys, keys)
        found = np.full(len(keys), -1)
        near = place < len(self.keys)
        for k in np.flatnonzero(near)[self.keys[place[near]] == keys[near]]:
            at = place[k]
            while at < len(self.keys) and self.keys[at] == keys[k]:
                if self.rule(at) == candidates[k]:
                    found[k] = at
                    break
                at += 1
        return found

    def rule(self, k: int) -> bytes:
        return self.texts[self.ends[k - 1] if k else 0 : self.ends[k]].tobytes()


@lru_cache(maxsize=4)
def _opened(name: str) -> DigestFile:
    return DigestFile(SparkFiles.get(name))


def _best_rules(index: DigestFile, hosts: list[str], paths: list[str]) -> np.ndarray:
    """The longest rule that fits each URL, or -1."""
    candidates, owner = [], []
    for k, (host, path) in enumerate(zip(hosts, paths)):
        path_bytes, labels = path.encode(), host.encode().split(b".")
        starts = [path_bytes[:n] for n in index.path_lengths if n <= len(path_bytes)]
        for depth in range(max(0, len(labels) - index.most_labels), len(labels)):
            parent = b".".join(labels[depth:])
            candidates += [parent + start for start in starts]
            owner += [k] * len(starts)
    rule, owner = index.find(candidates), np.array(owner, int)
    best = np.full(len(hosts), -1)
    hit = np.flatnonzero(rule >= 0)
    size = np.fromiter((len(candidates[k]) for k in hit), int, len(hit))
    for k in hit[np.argsort(size, kind="stable")]:
        best[owner[k]] = rule[k]
    return best


def _judge(name: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _opened(name)
        for batch in batches:
            best = _best_rules(index, batch.column("host").to_pylist(), batch.column("path").to_pylist())
            rules = [index.rule(k).decode() if k >= 0 else None for k in best]
            verdicts = [("block" if index.blocks[k] else "allow") if k >= 0 else DEFAULT_VERDICT for k in best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], [*batch.schema.names, "rule", "verdict"]
            )

    return run


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row's ``url``.

    A rule fits its host and all subdomains if the path starts with the rule's
    path; the longest fitting rule decides, and ``DEFAULT_VERDICT`` where none
    fits. A null url, or one without ``://``, has an empty host and path.
    """
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.translate(part(1), upper, lower).alias("host"), part(2).alias("path")).mapInArrow(
        _judge(write_digest_file(pages.sparkSession, rules)), f"page_id {id_type}, host string, path string, rule string, verdict string"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site rules' verdict on every url of the ``pages`` table."""
    return judge_urls(documents(spark, data_dir, "pages"), SITE_RULES)
