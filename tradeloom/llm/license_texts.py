"""Default phrases and templates for the license scanner, as (label, text) pairs."""

# Short phrases; every occurrence is reported.
PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

_GNU_LICENSES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    {} as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""

_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses, standard notices and typical one-line forms of common public licenses.
TEMPLATES = (
    ("apache-2.0", "under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("mit", "under the MIT License"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *((label, f"under the {name}") for label, name in _GNU_LICENSES.items()),
    *((label, _GNU_NOTICE.format(name)) for label, name in _GNU_LICENSES.items()),
    *((label, f"{label} 4.0") for label in _CREATIVE_COMMONS),
    *(
        (label, f"Creative Commons {name} 4.0 International")
        for label, name in _CREATIVE_COMMONS.items()
    ),
)
