"""Test that task code can be unpickled on executors that do not have this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from panelcast.llm.abuse import LexiconMatcher
from panelcast.llm.chunking import Chunker
from panelcast.llm.gram_blocks import near_words
from panelcast.llm.hamming import BinaryEncoder, MultiIndex
from panelcast.llm.repair_grammar import RepairParser
from panelcast.llm.round_robin import RoundRobinSchedule
from panelcast.llm.secret_scan import SecretScanner

UNPICKLE_SCRIPT = (
    "import pickle, sys; sys.modules['panelcast'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_is_pickled_by_value():
    text_processors = (LexiconMatcher, Chunker, RepairParser, SecretScanner, near_words)
    payload = cloudpickle.dumps(
        (*text_processors, BinaryEncoder, MultiIndex, RoundRobinSchedule)
    )
    subprocess.run([sys.executable, "-c", UNPICKLE_SCRIPT], input=payload, check=True)
