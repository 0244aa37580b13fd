"""Test that reused Python workers do not leak memory or threads. All texts are synthetic."""

import os
import random
import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.batches import apply_text_udf
from orderlake.llm.tokens import TokenizerFile
from tests.llm.corpus import random_text


def read_proc_status(pid: int) -> str:
    return Path(f"/proc/{pid}/status").read_text()


def parse_anon_rss_mb(status: str) -> float:
    return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) / 1024


def parse_thread_count(status: str) -> int:
    return int(re.search(r"Threads:\s+(\d+)", status)[1])


def statuses_around_tasks(name: str, tasks: int) -> list[str]:
    """Return this process's /proc status initially and after each run of a new encoder."""
    tokenizer = TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = pa.array([random_text(random.Random(seed), 200) for seed in range(100)])
    statuses = [read_proc_status(os.getpid())]
    for _ in range(tasks):
        tokenizer.encoder()(texts)
        pa.default_memory_pool().release_unused()
        statuses.append(read_proc_status(os.getpid()))
    return statuses


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_do_not_leak_memory_or_threads(monkeypatch, name):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        statuses = pool.submit(statuses_around_tasks, name, 14).result()
    assert parse_anon_rss_mb(statuses[-1]) - parse_anon_rss_mb(statuses[4]) < 12
    assert parse_thread_count(statuses[-1]) == parse_thread_count(statuses[0])


def test_task_releases_model_memory(spark):
    def load_model():
        initial_status = Path("/proc/self/status").read_text()
        model = [np.ones(1 << 12) for _ in range(6400)]
        # Keep a live allocation at the top of the heap to prevent automatic heap trimming.
        np.surviving_block = model[-1]
        return lambda texts: pa.array(
            [{"id": os.getpid(), "before": initial_status, "blocks": len(model)}]
        )

    worker_col = apply_text_udf(
        load_model, "text", "struct<id:long,before:string,blocks:long>"
    )
    [(worker,)] = spark.sql("SELECT 'some words' AS text").select(worker_col).collect()
    assert (
        parse_anon_rss_mb(read_proc_status(worker.id))
        - parse_anon_rss_mb(worker.before)
        < 50
    )
