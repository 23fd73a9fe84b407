"""Fixed values of the target application that the jobs use as defaults."""

from __future__ import annotations

from tableshift.sources.targets import TargetTable

# Tickets created before this wall-clock moment are not migrated.
CUTOFF = "2018-01-01 00:00:00"

# Audit user id that the target records as creator and last editor.
SYSTEM_USER = 1
# Language of all migrated text.
LANGUAGE = "es"
# Ticket status id of every migrated ticket ("open"), and the agent it goes to.
OPEN_TICKET_STATUS = 1
DEFAULT_AGENT = 1
# Status id of migrated events and public works ("published").
PUBLISHED_STATUS = 7
# Unit of the SLA amount of ticket categories.
SLA_PERIOD = "hours"
# Ticket status that is not migrated.
CLOSED_STATUS = "Cerrado"
# District label assumed for tickets that have none.
DEFAULT_DISTRICT = "7"

# Target district id of each source district label.
TICKET_DISTRICTS = {
    "Distrito 1": 1,
    "Distrito 2": 2,
    "Distrito 3": 3,
    "Distrito 4": 4,
    "Distrito 5": 6,
    "Distrito 6": 19,
    "Distrito 7": 6,
    "Distrito 8": 7,
    "Distrito 9": 8,
    "Distrito 10": 9,
    "Distrito 11": 10,
    "Distrito 12": 11,
    "Distrito 13": 12,
    "Distrito 14": 13,
    "Distrito 15": 14,
    "Distrito 16": 15,
    "Distrito 17": 16,
    "Distrito 18": 17,
    "Distrito 19": 21,
    "Distrito 20": 22,
}

# Target ticket category id of each source category label (no label gives 5).
TICKET_CATEGORIES = {
    "Denuncias Ambientales": 1,
    "Semáforo": 2,
    "Inundación de Casa por Lluvia": 3,
    "Toma de Vía Pública": 4,
    "Cierre Ilegal de Paso Vehicular": 6,
    "Congestionamiento Vial": 6,
    "Colisión Vehicular": 7,
    "Deslizamiento": 8,
    "Corte ilegal de árboles": 9,
    "Baches": 10,
    "Limpieza calle por lluvia": 11,
    "Tapa de alcantarilla": 12,
    "Tren de Aseo": 13,
    "Fuga de agua": 14,
    "Solar Baldío": 15,
    "Coronavirus": 16,
    "Alimentación": 17,
}

# News status id from the source's published flag: draft 1, published 7.
NEWS_STATUS = {False: 1, True: 7}

# Public-work district ids that the target renumbers; all others stay.
CONSTRUCTION_DISTRICTS = {5: 6}


# Target tables. Parents keep their source ids; child tables get new keys
# from the target; the news link table has no key of its own.
TICKET_CATEGORY = TargetTable("TicketCategory", keep_ids=True)
TICKET = TargetTable("Ticket", keep_ids=True)
TICKET_COMMENT = TargetTable("TicketComment")
DEPARTMENT = TargetTable("Department")
TICKET_IMAGE = TargetTable("TicketImage")
NEWS_CATEGORY = TargetTable("NewsCategory", keep_ids=True)
NEWS = TargetTable("News", keep_ids=True)
NEWS_IMAGE = TargetTable("NewsImage")
NEWS_CATEGORY_LINK = TargetTable("news_categories__news_category", key=None)
EVENT_CATEGORY = TargetTable("EventCategory", keep_ids=True)
EVENT = TargetTable("Event", keep_ids=True)
EVENT_IMAGE = TargetTable("EventImage")
EVENT_COMMENT = TargetTable("EventComment")
CONSTRUCTION_TYPE = TargetTable("ConstructionType", keep_ids=True)
CONSTRUCTION = TargetTable("Construction", keep_ids=True)
CONSTRUCTION_IMAGE = TargetTable("ConstructionImage")
CONSTRUCTION_COMMENT = TargetTable("ConstructionComment")
# The newest logged version of every changed ticket, and the status of each
# ticket over the migration runs.
TICKET_VERSION = TargetTable("TicketVersion", key="ticket_id", keep_ids=True)
TICKET_STATUS_HISTORY = TargetTable("TicketStatusHistory", key=None)
# Source tickets that the migration leaves out, with the rule each fails.
TICKET_REJECTION = TargetTable("TicketRejection", key=None)
AGENT = TargetTable("Agent")
ROLE = TargetTable("Role")
USER = TargetTable("User")
