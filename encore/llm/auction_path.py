"""The cheapest repair of a conversation's turns, as a shortest path found by an auction.

A node says how many turns have been dealt with and which role was kept last;
its arcs are the edits possible there. Every node has a price, which never
exceeds the cost of the way to the end. A path grows from its end node along
an arc as cheap as the price says. Where there is none, the node's price rises
to the least that is left, and the path gives the node up. When the path meets
a node whose price is known to be the true cost, the same holds for all its
nodes. Nodes are settled from the last turn to the first, so that the path is
always short.
"""

from __future__ import annotations

from functools import lru_cache

#: A turn's code is the initial of its role, in upper case if its text is cut off; ``x`` for other roles.
MUST_GO = "-"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: What was kept last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)


def _arcs(code: str, state: int) -> list[tuple[str, int, int, int]]:
    """(letter, cost, turns dealt with, next state) of every edit, in order of letters; an empty code is the end of the turns."""
    due = ASSISTANT if state == USER else USER
    arcs = [("I", INSERT, 0, due)]
    if code:
        arcs.insert(0, ("D", DELETE, 1, state))
    if code and code != MUST_GO:
        extra = CUT_OFF if code.isupper() else 0
        role = {"u": USER, "a": ASSISTANT, "s": SYSTEM}.get(code.lower())
        if role == due or role == SYSTEM and state == NOTHING:
            arcs.append(("K", KEEP + extra, 1, role))
        arcs.append(("R", REROLE + extra, 1, due))
    return arcs


ARCS = {code: [_arcs(code, state) for state in range(4)] for code in ["", MUST_GO, *"suaxSUAX"]}


def _ways(node: int, layers: list) -> list[tuple[str, int, int]]:
    """(letter, cost, next node) of the arcs from a node; the nodes of one layer have four numbers in a row."""
    return [(letter, cost, (node & ~3) + 4 * turns + state) for letter, cost, turns, state in layers[node >> 2][node & 3]]


def _settle(origin: int, layers: list, prices: list[int], settled: bytearray) -> None:
    """Run the auction from one node until its path meets a settled node."""
    path = [origin]
    while not settled[path[-1]]:
        node = path[-1]
        least, follow = min((cost + prices[to], to) for _, cost, to in _ways(node, layers))
        if prices[node] < least:
            prices[node] = least
            if node != origin:
                path.pop()
        else:
            path.append(follow)
    for node in path:
        settled[node] = 1


@lru_cache(maxsize=4096)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest way to roles of the form ``(s?(ua)+)?``.

    Edits are K(eep), R(erole to user or assistant), D(elete) and I(nsert a
    user or assistant turn), one letter each in order; of equally cheap ways,
    the first by ASCII.
    """
    layers = [ARCS[code] for code in codes] + [ARCS[""]]
    prices, settled = [0] * (4 * len(layers)), bytearray(4 * len(layers))
    end = 4 * len(codes)
    settled[end + NOTHING] = settled[end + ASSISTANT] = 1
    for layer in range(len(codes), -1, -1):
        for state in range(4):
            _settle(4 * layer + state, layers, prices, settled)
    # Prices are true costs now, so an arc is on a cheapest way if it explains its node's price.
    node, edits = 0, []
    while node not in (end + NOTHING, end + ASSISTANT):
        letter, node = next((letter, to) for letter, cost, to in _ways(node, layers) if prices[node] == cost + prices[to])
        edits.append(letter)
    return prices[0], "".join(edits)
