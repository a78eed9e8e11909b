"""The order in which packing sends its queues, against deficit round-robin played step by step."""

import numpy as np
import pytest

from chatsift.llm.packing import SCALE, RoundRobin


def sent_step_by_step(totals, credits, quantum):
    """For each queue, the tokens that all queues had sent before each of its quanta."""
    left, saved, before, sent = list(totals), [0] * len(totals), [[] for _ in totals], 0
    while any(left):
        for k, credit in enumerate(credits):
            saved[k] += credit
            while saved[k] >= quantum * SCALE:
                saved[k] -= quantum * SCALE
                if left[k]:
                    before[k].append(sent)
                    size = min(quantum, left[k])
                    left[k] -= size
                    sent += size
    return before


@pytest.mark.parametrize("totals, weights", [
    ([500], [1]),
    ([1000, 300, 7], [1000, 300, 7]),
    ([64, 640, 333], [5, 1, 2]),
    ([1, 1, 900], [1, 1, 1]),
])
@pytest.mark.parametrize("quantum", [1, 8, 64])
def test_quanta_are_sent_in_turn(totals, weights, quantum):
    dealer = RoundRobin(totals, weights, 64, quantum)
    for k, expected in enumerate(sent_step_by_step(totals, dealer.credit.tolist(), quantum)):
        assert dealer.position(k, np.arange(len(expected))).tolist() == expected
