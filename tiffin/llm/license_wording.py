"""Standard text of common licenses, in the template syntax of ``tiffin.llm.templates``."""

# Names that identify a license family wherever they appear in a text.
MENTIONS = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

_LICENSED_UNDER = (
    "(licensed|released|distributed|published|available) under [the terms of] [the|a]"
)
_SPDX = "SPDX-License-Identifier:"
_GNU_GRANT = "you can redistribute it and/or modify it under the terms of the"
_CREATIVE_COMMONS = "(CC BY|Creative Commons Attribution)"
_NON_COMMERCIAL = "(NC|NonCommercial|Non-Commercial)"
_SHARE_ALIKE = "(SA|ShareAlike|Share-Alike)"
_NO_DERIVATIVES = "(ND|NoDerivatives|NoDerivs|No-Derivatives)"
_VERSION_SUFFIX = "(1.0|2.0|2.5|3.0|4.0|license|licence)"
_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <bullet:1> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <bullet:1> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED [BY <holder:16>] "AS IS"'

# Grants and notices that declare a specific license for a work.
STATEMENTS = {
    "mit": f"""
        {_LICENSED_UNDER} MIT (license|licence) | {_SPDX} MIT |
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <work:12> to deal in the (Software|Materials) without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the (Software|Materials), and to permit persons to whom the
        (Software is|Materials are) furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [including the next paragraph] shall
        be included in all copies or substantial portions of the (Software|Materials).
    """,
    "apache-2.0": f"{_LICENSED_UNDER} Apache [Software] [License] [Version|v] 2.0 | {_SPDX} Apache-2.0",
    "gpl-2.0": f"""
        ({_LICENSED_UNDER}|{_GNU_GRANT}) [GNU] (General Public License|GPL)
        [as published by the Free Software Foundation] [either] (version 2|v2) | {_SPDX} GPL-2.0
    """,
    "gpl-3.0": f"""
        ({_LICENSED_UNDER}|{_GNU_GRANT}) [GNU] (General Public License|GPL)
        [as published by the Free Software Foundation] [either] (version 3|v3) | {_SPDX} GPL-3.0
    """,
    "lgpl": f"""
        ({_LICENSED_UNDER}|{_GNU_GRANT}) [GNU] ((Lesser|Library) General Public License|LGPL) | {_SPDX} LGPL
    """,
    "agpl": f"({_LICENSED_UNDER}|{_GNU_GRANT}) [GNU] (Affero General Public License|AGPL) | {_SPDX} AGPL",
    "mpl-2.0": f"""
        ({_LICENSED_UNDER}|subject to the terms of the) Mozilla Public License [version|v] 2.0 |
        {_SPDX} MPL-2.0
    """,
    "bsd-2-clause": f"{_BSD_CLAUSES} {_BSD_DISCLAIMER} | ({_LICENSED_UNDER}|{_SPDX}) BSD-2-Clause",
    "bsd-3-clause": f"""
        {_BSD_CLAUSES}
        <bullet:1> (Neither the name|The name) <holder:24> may [not] be used to endorse or promote
        products derived from this software without specific prior written permission.
        {_BSD_DISCLAIMER} | ({_LICENSED_UNDER}|{_SPDX}) BSD-3-Clause
    """,
    "isc": f"""
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. | {_LICENSED_UNDER} ISC License | {_SPDX} ISC
    """,
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0": f"CC0 1.0 | {_LICENSED_UNDER} CC0",
    "cc-by": f"{_CREATIVE_COMMONS} {_VERSION_SUFFIX}",
    "cc-by-sa": f"{_CREATIVE_COMMONS} {_SHARE_ALIKE} {_VERSION_SUFFIX}",
    "cc-by-nd": f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES} {_VERSION_SUFFIX}",
    "cc-by-nc": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_VERSION_SUFFIX}",
    "cc-by-nc-sa": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE} {_VERSION_SUFFIX}",
    "cc-by-nc-nd": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES} {_VERSION_SUFFIX}",
    "all-rights-reserved": "[Copyright <years and holder:12>] All rights reserved.",
}
