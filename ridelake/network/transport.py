"""The per-task rebalancing solver, run on one bounded tile of station balances.

It solves the tile's transportation problem exactly, by successive shortest paths with node
potentials (Ahuja, Magnanti and Orlin, "Network Flows", 1993).
"""

import numpy as np
import pandas as pd

UNITS_PER_MILE = 100_000

_INFINITE_COST = np.iinfo(np.int64).max // 2
_SENDERS_PER_BATCH = 64


def plan_transfers(balances: pd.DataFrame, radius: float) -> pd.DataFrame:
    """Return the transfers that balance ``surplus`` at ``x, y, z`` with minimum bike-miles.

    Each transfer includes ``from_price``, its sender's node potential. Of all optimal potentials,
    these are the highest that do not exceed any station's previous ``price``, which keeps prices
    consistent across the tiles of a month.
    """
    balances = balances.sort_values("station_id")
    senders = balances[balances["surplus"] > 0]
    receivers = balances[balances["surplus"] < 0]
    solver = _MinCostFlowSolver(senders, receivers, radius)
    while solver.spare.any():
        source_costs = np.where(solver.spare > 0, 0, _INFINITE_COST)
        solver.send_along(
            *solver.cheapest_paths(
                source_costs, np.full(len(receivers), _INFINITE_COST)
            )
        )
    solver.cheapest_paths(
        senders["price"].to_numpy() - solver.sender_price,
        receivers["price"].to_numpy() - solver.receiver_price,
    )
    sender_idx, receiver_idx = np.array(list(solver.bikes)).T
    return pd.DataFrame(
        {
            "from_station": senders["station_id"].to_numpy()[sender_idx],
            "to_station": receivers["station_id"].to_numpy()[receiver_idx],
            "no_bikes": list(solver.bikes.values()),
            "from_price": solver.sender_price[sender_idx],
        }
    )


class _MinCostFlowSolver:
    """Maintains a partial flow that has minimum cost for the bikes moved so far.

    The prices (node potentials) certify optimality: every edge costs at least its receiver's price
    minus its sender's, with equality on edges that carry flow.
    """

    def __init__(
        self, senders: pd.DataFrame, receivers: pd.DataFrame, radius: float
    ) -> None:
        self.spare = senders["surplus"].to_numpy(copy=True)
        self.wanted = -receivers["surplus"].to_numpy()
        self.sender_price = np.zeros(len(senders), dtype=np.int64)
        self.receiver_price = np.zeros(len(receivers), dtype=np.int64)
        self.bikes: dict[tuple[int, int], int] = {}
        origins, targets = (
            stations[["x", "y", "z"]].to_numpy() for stations in (senders, receivers)
        )
        chords = np.linalg.norm(origins[:, None] - targets, axis=2)
        miles = 2 * radius * np.arcsin(np.minimum(chords / (2 * radius), 1))
        self.costs = np.rint(miles * UNITS_PER_MILE).astype(np.int64)

    def cheapest_paths(
        self, sender_cost: np.ndarray, receiver_cost: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Relax the given costs in place to shortest-path costs, and add them to the prices.

        Paths run through the residual graph, so they may reroute flow: a receiver's current sender
        can serve another instead. Returns the predecessor of each receiver and of each sender.
        """
        flow_senders, flow_receivers = (
            np.array(list(self.bikes), dtype=int).reshape(-1, 2).T
        )
        prev_sender = np.full(len(self.wanted), -1)
        prev_receiver = np.full(len(self.spare), -1)
        pending = sender_cost < _INFINITE_COST
        while pending.any():
            pending_idx = np.flatnonzero(pending)
            batch = pending_idx[
                np.argsort(sender_cost[pending_idx], kind="stable")[:_SENDERS_PER_BATCH]
            ]
            pending[batch] = False
            path_costs = (
                self.costs[batch] + (sender_cost + self.sender_price)[batch, None]
            )
            min_costs = path_costs.min(axis=0) - self.receiver_price
            improved = min_costs < receiver_cost
            receiver_cost[improved] = min_costs[improved]
            prev_sender[improved] = batch[path_costs[:, improved].argmin(axis=0)]

            relaxed = np.flatnonzero(
                receiver_cost[flow_receivers] < sender_cost[flow_senders]
            )
            np.minimum.at(
                sender_cost,
                flow_senders[relaxed],
                receiver_cost[flow_receivers[relaxed]],
            )
            relaxed = relaxed[
                receiver_cost[flow_receivers[relaxed]]
                == sender_cost[flow_senders[relaxed]]
            ]
            prev_receiver[flow_senders[relaxed]] = flow_receivers[relaxed]
            pending[flow_senders[relaxed]] = True
        self.sender_price += sender_cost
        self.receiver_price += receiver_cost
        return prev_sender.tolist(), prev_receiver.tolist()

    def send_along(self, prev_sender: list[int], prev_receiver: list[int]) -> None:
        """Augment the shortest path to each receiver with unmet demand, up to residual capacity."""
        for receiver in np.flatnonzero(self.wanted).tolist():
            sender = prev_sender[receiver]
            amount = int(self.wanted[receiver])
            path_edges = [((sender, receiver), 1)]
            while amount and (rerouted := prev_receiver[sender]) >= 0:
                amount = min(amount, self.bikes.get((sender, rerouted), 0))
                path_edges += [
                    ((sender, rerouted), -1),
                    ((prev_sender[rerouted], rerouted), 1),
                ]
                sender = prev_sender[rerouted]
            if amount := min(amount, int(self.spare[sender])):
                self.spare[sender] -= amount
                self.wanted[receiver] -= amount
                for edge, sign in path_edges:
                    if flow := self.bikes.pop(edge, 0) + sign * amount:
                        self.bikes[edge] = flow
