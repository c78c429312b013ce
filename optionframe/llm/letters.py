"""Words of letters."""

import re
import sys

# `re` counts fractions, raised digits and the like as word characters though they are no letters.
_NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())

#: Runs of letters, as the property L of Unicode has them.
WORD = re.compile(rf"[^\W\d_{_NUMBERS}]+")
