"""Iterative graph algorithms for reply trees and the user reply network.

Each iteration is materialized to a scratch table, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from pyspark import cloudpickle

from threadmill.graph import within_batch

cloudpickle.register_pickle_by_value(within_batch)
