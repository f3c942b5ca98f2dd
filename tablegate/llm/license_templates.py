"""License notice templates that the license classifier trains on and matches against."""

UNKNOWN = "unknown"
RIGHTS_RESERVED = "all-rights-reserved"

# Common names for each license family, and distinctive sentences from its standard notice.
TEMPLATES = {
    "agpl": (
        "under the GNU Affero General Public License",
        "under the GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    RIGHTS_RESERVED: (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "apache": (
        "under the Apache License",
        "under the Apache License, Version 2.0",
        "under the Apache 2.0 license",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache",
    ),
    "bsd": (
        "under the BSD License",
        "under the BSD 2-Clause License",
        "under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "under CC BY 3.0",
        "under CC BY 4.0",
        "under a Creative Commons Attribution License",
        "under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "under CC BY-NC 4.0",
        "under Creative Commons Attribution-NonCommercial",
        "under a Creative Commons Attribution Non-Commercial License",
        "under CC BY-NC-ND 4.0",
        "under CC BY-NC-SA 4.0",
        "under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "under a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "cc-by-nd": (
        "under CC BY-ND 4.0",
        "under a Creative Commons Attribution-NoDerivs License",
        "under Creative Commons Attribution No Derivatives",
        "under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "under CC BY-SA 4.0",
        "under Creative Commons Attribution-Share Alike",
        "under the Creative Commons Attribution-ShareAlike License",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gpl": (
        "under the GNU General Public License",
        "under the GNU GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "lgpl": (
        "under the GNU Lesser General Public License",
        "under the GNU Library General Public License",
        "under the GNU LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ),
    "mit": (
        "under the MIT License",
        "is MIT licensed",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL",
    ),
    "public-domain": (
        "under CC0 1.0",
        "is dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Boilerplate that can precede or follow any license name.
PREFIXES = (
    "",
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "This project is made available",
    "The text is published",
    "Copyright (c) 2020 The Authors. All rights reserved. Licensed",
)
SUFFIXES = (
    "",
    "version 2",
    "version 3 or any later version",
    "unless otherwise noted",
    "See the LICENSE file for details",
    "additional terms may apply",
)

# Synthetic sentences that share the templates' vocabulary but grant none of these licenses.
HARD_NEGATIVES = (
    "under the Example License",
    "under a commercial license",
    "under the Example Public License, Version 2.0",
    "under the laws of the state",
    "SPDX-License-Identifier: Example",
    "The driver lost the license and all rights to drive",
    "The seats are reserved for the general public",
    "A person who studied at MIT wrote the software",
    "The Apache lived in the south",
    "The gnu is an antelope and BSD is a system",
    "Mozilla and Creative Commons published a report",
    "Send it in cc by 4 at the latest",
    "The public may use the library free of charge",
    "The domain is subject to the following conditions",
)
