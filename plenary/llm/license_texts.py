"""Statements and notices by which texts declare their licence.

Relatives share most of their words, so each needs its own wording with the
clauses that tell it apart.
"""


#: Tag that names a licence by its identifier.
TAG = "SPDX-License-Identifier"


def gnu(name: str, version: str) -> tuple[str, ...]:
    """The statement and the notices of a licence of the GNU family, with and without later versions."""
    return (
        f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} version "
        f"{version} as published by the Free Software Foundation.",
        f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation; version {version} of the License.",
        f"This work is licensed under the {name}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.",
    )


BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
)
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the copyright holder."
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
BSD_AUTHOR = (
    "The name of the author may not be used to endorse or promote products derived from this software without specific "
    "prior written permission."
)


def bsd(*more: str) -> tuple[str, ...]:
    """The BSD conditions and ``more`` of them, as a plain and as a numbered list."""
    first, *rest = (*BSD_CONDITIONS, *more)
    return " ".join([first, *rest]), " ".join([first, *(f"{n}. {text}" for n, text in enumerate(rest, 1))])


# The grants of MIT and ISC are also those of MIT-0 and 0BSD, which lack the conditions. So each holds what follows the grant.
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so"
)
MIT_CONDITIONS = (
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software."
)
MIT_WARRANTY = "The software is provided \"as is\", without warranty of any kind"
ISC_CONDITIONS = "provided that the above copyright notice and this permission notice appear in all copies."
ISC_WARRANTY = "The software is provided \"as is\" and the author disclaims all warranties with regard to this software"


def isc(*more: str) -> tuple[str, ...]:
    """The ISC grant, in both spellings, and what follows it."""
    return tuple(
        " ".join((f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted", *more))
        for both in ("and/or", "and")
    )


#: SPDX identifier of the licence and wordings that grant it.
STATEMENTS = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        f"{MIT_GRANT}, {MIT_CONDITIONS} {MIT_WARRANTY}",
    ),
    "MIT-0": (f"{MIT_GRANT}. {MIT_WARRANTY}",),
    "ISC": isc(ISC_CONDITIONS, ISC_WARRANTY),
    "0BSD": isc(ISC_WARRANTY),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-1.0": gnu("GNU General Public License", "1"),
    "GPL-2.0": gnu("GNU General Public License", "2"),
    "GPL-3.0": gnu("GNU General Public License", "3"),
    "LGPL-2.0": gnu("GNU Library General Public License", "2"),
    "LGPL-2.1": gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu("GNU Lesser General Public License", "3"),
    "AGPL-3.0": gnu("GNU Affero General Public License", "3"),
    "BSD-2-Clause": BSD_CONDITIONS[:1],
    "BSD-3-Clause": (*bsd(BSD_ENDORSEMENT), *bsd(BSD_AUTHOR)),
    "BSD-4-Clause": bsd(BSD_ADVERTISING, BSD_ENDORSEMENT),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
}


def tagged(name: str) -> tuple[str, ...]:
    """The tag with each identifier of a licence."""
    names = (name, f"{name}-only", f"{name}-or-later") if "GPL" in name else (name,)
    return tuple(f"{TAG}: {n}" for n in names)


LICENSES = {name: (*wordings, *tagged(name)) for name, wordings in STATEMENTS.items()}
