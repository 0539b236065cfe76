"""Templates for common licences and licence notices, as ``(label, markup)`` pairs.

In the markup, ``[words]`` are optional, ``{these|or those}`` are alternatives, and ``<name 1-8>``
matches any one to eight words. Matching ignores case and punctuation.
"""

# Licence names that match anywhere in a text.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

_LICENSED_UNDER = """[this <work 1-3> is] {licensed|licenced|released|distributed|available} under
    [the terms of] [{the|a}]"""
_LICENSE = "{license|licence}"
_GPL = "{GNU General Public License|[GNU] GPL}"

_GNU_HEADER = """free software: you can redistribute it and/or modify it under the terms of the
    GNU %s Public License as published by the Free Software Foundation, either version %s
    [of the License], or (at your option) any later version"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
    <bullet 0-1> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <bullet 0-1> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. %s THIS SOFTWARE IS PROVIDED BY <holder 1-12> "AS IS" """

_NO_ENDORSEMENT = """<bullet 0-1> Neither the name of <holder 1-12> nor the names of [its]
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""

_MIT = """[Copyright <holder 1-16>] Permission is hereby granted, free of charge, to any person
    obtaining a copy of this software and associated documentation files (the "Software"), to deal
    in the Software without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [(including the next paragraph)] shall be
    included in all copies or substantial portions of the Software."""

_ISC = """[Copyright <holder 1-16>] Permission to use, copy, modify, and[/or] distribute this
    software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies."""

_APACHE = """Apache License, [Version] 2.0 [(the "License"); you may not use this <file 1-2> except
    in compliance with the License.]"""

NOTICES = (
    ("mit-notice", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    ("mit-text", _MIT),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD % ""),
    ("bsd-3-clause", _BSD % _NO_ENDORSEMENT),
    ("apache-2.0", f"{_LICENSED_UNDER} {_APACHE}"),
    ("gpl-2.0", f"{_LICENSED_UNDER} {_GPL} {{version 2|v2}}"),
    ("gpl-3.0", f"{_LICENSED_UNDER} {_GPL} {{version 3|v3}}"),
    ("gpl-2.0-or-later", _GNU_HEADER % ("General", "2")),
    ("gpl-3.0-or-later", _GNU_HEADER % ("General", "3")),
    ("lgpl-2.1-or-later", _GNU_HEADER % ("Lesser General", "2.1")),
    ("lgpl-3.0-or-later", _GNU_HEADER % ("Lesser General", "3")),
    ("agpl-3.0-or-later", _GNU_HEADER % ("Affero General", "3")),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, {v.|version} 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc-by-4.0", f"{_LICENSED_UNDER} {{CC BY|Creative Commons Attribution}} 4.0"),
    (
        "cc-by-sa-4.0",
        f"{_LICENSED_UNDER} {{CC BY-SA|Creative Commons Attribution-ShareAlike}} 4.0",
    ),
    (
        "cc-by-nc-4.0",
        f"{_LICENSED_UNDER} {{CC BY-NC|Creative Commons Attribution-NonCommercial}} 4.0",
    ),
    ("cc0-1.0", f"{_LICENSED_UNDER} [Creative Commons] CC0 [1.0] [Universal]"),
    ("all-rights-reserved", "[Copyright <holder 1-16>] All rights reserved"),
)

TEMPLATES = (*PHRASES, *NOTICES)
