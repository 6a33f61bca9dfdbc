"""Operators that prepare text, pages, vectors and chats for model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.  Nothing else in the library imports
this subpackage.
"""

import sys

from ..session import ship_by_value

ship_by_value(sys.modules[__name__])
