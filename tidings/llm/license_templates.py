"""Marked-up templates of common licenses: whole texts and the headers of source files.

Holders, years and list marks are replaceable. Short licenses are written out
here; the terms of long ones come from their own texts in ``license_texts``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met"
    " <<any 1>> redistributions of source code must retain the above copyright notice this list of conditions and the"
    " following disclaimer"
    " <<any 1>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
    " following disclaimer in the documentation and or other materials provided with the distribution "
)
_BSD_ADVERTISING = (
    "<<any 1>> all advertising materials mentioning features or use of this software must display the following"
    " <<one of acknowledgement acknowledgment>> this product includes software developed by <<any 25>> "
)
_BSD_ENDORSEMENT = (
    "<<any 1>> <<optional>>neither<<end>> the <<one of name names>> <<any 25>> be used to endorse or promote products"
    " derived from this software without specific prior written permission "
)
_BSD_END = (
    "this software is provided by <<any 15>> as is and any express or implied warranties including but not limited to the"
    " implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall"
    " <<any 15>> be liable for any direct indirect incidental special exemplary or consequential damages including but not"
    " limited to procurement of substitute goods or services loss of use data or profits or business interruption however"
    " caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise"
    " arising in any way out of the use of this software even if advised of the possibility of such damage"
)
_GNU_GRANT = (
    "you can redistribute it and or modify it under the terms of <<optional>>version <<any 2>> of<<end>> the gnu {}general"
    " public license <<optional>>version <<any 2>><<end>> as published by the free software foundation"
)

SHORT = {
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " <<optional>>associated<<end>> documentation files the software to deal in the software without restriction including"
    " without limitation the rights to use copy modify merge publish distribute <<optional>>sub<<end>>"
    " <<one of sublicense license>> and or sell copies of the software and to permit persons to whom the software is"
    " furnished to do so subject to the following conditions the above copyright notice and this permission notice"
    " <<optional>>including the next paragraph<<end>> shall be included in all copies or substantial portions of the"
    " software the software is provided as is without warranty of any kind express or implied including but not limited to"
    " the warranties of merchantability fitness for a particular purpose and <<optional>>non<<end>>"
    " <<one of noninfringement infringement>> in no event shall <<any 15>> be liable for any claim damages or other"
    " liability whether in an action of contract tort or otherwise arising from out of or in connection with the software"
    " or the use or other dealings in the software",
    "bsd-2-clause-text": _BSD_START + _BSD_END,
    "bsd-3-clause-text": _BSD_START + _BSD_ENDORSEMENT + _BSD_END,
    "bsd-4-clause-text": _BSD_START + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_END,
    "isc-text": "permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose with or"
    " without fee is hereby granted provided that the above copyright notice and this permission notice appear in all"
    " copies the software is provided as is and <<any 15>> <<one of disclaims disclaim>> all warranties with regard to this"
    " software including all implied warranties of merchantability and fitness in no event shall <<any 15>> be liable for"
    " any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or"
    " profits whether in an action of contract negligence or other tortious action arising out of or in connection with the"
    " use or performance of this software",
    "apache-2.0-header": "licensed under the apache license version 2 0 the license you may not use <<any 6>> except in"
    " compliance with the license you may obtain a copy of the license at <<any 12>> unless required by applicable law or"
    " agreed to in writing software distributed under the license is distributed on an as is basis without warranties or"
    " conditions of any kind either express or implied see the license for the specific language governing permissions and"
    " limitations under the license",
    "mpl-1.1-header": "the contents of this file are subject to the mozilla public license version 1 1 the license you may"
    " not use this file except in compliance with the license you may obtain a copy of the license at <<any 8>> software"
    " distributed under the license is distributed on an as is basis without warranty of any kind either express or implied"
    " see the license for the specific language governing rights and limitations under the license",
    "mpl-2.0-header": "this source code form is subject to the terms of the mozilla public license <<one of v version>> 2 0"
    " if a copy of the mpl was not distributed with this file you can obtain one at",
    "gpl-header": _GNU_GRANT.format(""),
    "lgpl-header": _GNU_GRANT.format("<<one of lesser library>> "),
}

# Where the terms of a text start, and what follows them.
_TERMS = {
    "apache-2.0": ('"License" shall mean the terms', "END OF TERMS AND CONDITIONS"),
    "gpl-2.0": ("This License applies to any program", "END OF TERMS AND CONDITIONS"),
    "gpl-3.0": ('"This License" refers to version 3', "END OF TERMS AND CONDITIONS"),
    "lgpl-2.0": ("This License Agreement applies to any", "END OF TERMS AND CONDITIONS"),
    "lgpl-2.1": ("This License Agreement applies to any", "END OF TERMS AND CONDITIONS"),
    "lgpl-3.0": ("This version of the GNU Lesser General Public License", None),
    "mpl-1.1": ('"Commercial Use" means', "EXHIBIT A -"),
    "mpl-2.0": ('"Contributor"', "Exhibit A - Source Code"),
}
_LIST_MARK = re.compile(r"^[ \t]*(?:\(?(?:[a-z]|\d{1,2})[.)]|\d+(?:\.\d+)+\.?)(?=\s)", re.MULTILINE)


def license_text(name: str) -> str:
    return (files(__package__) / "license_texts" / f"{name}.txt").read_text("utf-8")


@cache
def long_texts() -> dict[str, str]:
    """Templates of whole license terms, without title, preamble and advice on use."""
    templates = {}
    for name, (first, after) in _TERMS.items():
        text = license_text(name)
        start = text.index(first)
        terms = text[start : text.index(after, start) if after else None]
        templates[f"{name}-text"] = _LIST_MARK.sub(" <<any 3>> ", re.sub("[<>]", " ", terms))
    return templates
