"""The shared fixtures of the tests, and this folder's helpers on the path."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
