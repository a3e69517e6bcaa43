"""Default notice templates for the license scan."""

# Maps each SPDX identifier to the license names that may appear in a notice.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
}

# Phrases that precede a license name in a notice.
NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

# Standard boilerplate that grants a license or reserves rights.
GRANT_TEXTS = {
    "all-rights-reserved": "All rights reserved.",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "GPL-2.0": (
        "you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License"
    ),
    "GPL-3.0": (
        "you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

NOTICES = (
    *GRANT_TEXTS.items(),
    *(
        (spdx_id, f"{prefix} {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
)
