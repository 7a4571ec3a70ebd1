"""Reading physical plans."""

import io
import re
from contextlib import redirect_stdout


def plan_of(frame, mode="simple"):
    with redirect_stdout(io.StringIO()) as printed:
        frame.explain(mode)
    return printed.getvalue()


def shuffled_columns(frame):
    """The names of all columns that go into an exchange."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_of(frame, "formatted")
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))
