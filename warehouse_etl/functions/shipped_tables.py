"""The table functions shipped with the job runner: each turns one value into rows of a SQL job."""

from __future__ import annotations

import re

from pyspark.sql.functions import udtf

FRAME = re.compile(r"[ \t]*at ([^()]+)\(([^()]*)\)[ \t\r]*")
NUMBERED = re.compile(r"(.*):([0-9]{1,9})", re.DOTALL)


@udtf(returnType="frame_no int, class_name string, method string, source_file string, source_line int")
class stack_frames:
    """The frames of a Java stack trace, top to bottom; text without frames and NULL give no rows.

    A frame is a line such as ``at com.shop.Load.run(Load.java:12)``.
    """

    def eval(self, text):
        frames = filter(None, map(FRAME.fullmatch, (text or "").split("\n")))
        for number, frame in enumerate(frames, start=1):
            call, place = frame.groups()
            owner, dot, method = call.rpartition(".")
            numbered = NUMBERED.fullmatch(place)
            source, line = (numbered[1], int(numbered[2])) if numbered else (place, None)
            yield number, owner if dot else None, method, source, line
