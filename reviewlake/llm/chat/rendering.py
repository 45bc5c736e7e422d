"""Render a repaired sequence of turns with a chat template."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from reviewlake.llm.chat.automaton import (
    START,
    STATES,
    RepairCosts,
    find_closing_roles,
    find_bridging_roles,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message prefix and suffix, and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


class _TranscriptBuilder:
    """Builds a transcript incrementally, tracking the offsets of each message's content."""

    def __init__(self, template: ChatTemplate, state: int):
        self.template, self.state = template, state
        self.pieces: list[str] = []
        self.length = 0
        self.messages: list[dict] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def begin(self, role: int) -> None:
        if self.state != START:
            self.write(self.template.closing)
        self.write(self.template.opening.format(role=STATES[role]))
        self.state = role
        self._note_message()

    def extend(self, content: str) -> None:
        if not self.messages:
            self._note_message()
        self.write(content)
        self.messages[-1]["end"] = self.length

    def _note_message(self) -> None:
        self.messages.append(
            {"role": STATES[self.state], "start": self.length, "end": self.length}
        )


def render_turns(
    turns: Sequence[dict],
    states: Sequence[int],
    is_last_part: bool,
    costs: RepairCosts,
    template: ChatTemplate,
) -> dict:
    """Render (role, text) turns following the state path `states`, and count the repairs.

    Only the last part of a conversation closes its final message, so the parts concatenate into the full transcript.
    """
    transcript = _TranscriptBuilder(template, states[0])
    n_merged = n_relabelled = n_inserted = cost = 0
    for turn, (from_state, to_state) in zip(turns, pairwise(states), strict=True):
        cost += costs.turn(turn["role"])[from_state, to_state]
        n_relabelled += turn["role"] != STATES[to_state]
        if costs.merges(from_state, to_state):
            n_merged += 1
            transcript.extend(template.separator)
        else:
            bridging_roles = find_bridging_roles(from_state, to_state)
            n_inserted += len(bridging_roles)
            for role in (*bridging_roles, to_state):
                transcript.begin(role)
        transcript.extend(turn["text"])
    if is_last_part:
        cost += costs.ending[states[-1]]
        for role in find_closing_roles(states[-1]):
            n_inserted += 1
            transcript.begin(role)
        transcript.write(template.closing)
    counts = {
        "n_turns": len(turns),
        "n_merged": n_merged,
        "n_relabelled": n_relabelled,
        "n_inserted": n_inserted,
    }
    return {
        "text": "".join(transcript.pieces),
        "messages": transcript.messages,
        **counts,
        "repair_cost": float(cost),
    }
