"""Seeded fits on several partitions. Run as a module, it saves their results from a session with one small core."""

import json
import sys

from cohortcast.learning.regressors import Boosting, Forest

FOREST = Forest(n_trees=3, max_depth=3)
BOOSTING = Boosting(n_trees=3, max_depth=2, learning_rate=0.5)
