"""Operators that turn a web crawl into training data for language models.

They extract, filter, deduplicate, mix and tokenize documents. ``queries`` wires each to its input table. The
rest of the library does not depend on this package.
"""

from zonepulse import functions
from zonepulse.parallel.shipping import register_pickle_by_value

# Pickle model and vocabulary classes by value for the executors, along with the column functions their methods use.
register_pickle_by_value(__name__)
register_pickle_by_value(functions.__name__)
