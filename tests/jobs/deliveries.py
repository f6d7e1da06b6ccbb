"""A small synthetic delivery covering all five entities."""

from pathlib import Path

from cartilha import entities
from cartilha.domain import GOALS
from tests.support import write_entity_csv, result

_GOALS = dict.fromkeys(GOALS.values(), 65.0)


def write_all_entity_csvs(output_dir: Path) -> str:
    """Write CSVs covering two years and two states, with a 2024 tie and one row to quarantine."""
    municipal_records = [
        result(ano=2023, taxa_alfabetizacao=58.0),
        result(),
        result(id_municipio="3500002"),
        result(id_municipio="2900001", taxa_alfabetizacao=50.0),
        result(id_municipio="3500003.0"),
    ]
    state_records = [
        result(ano=year, sigla_uf=state, rede=network)
        for year in (2023, 2024)
        for state in ("SP", "BA")
        for network in "03"
    ]
    write_entity_csv(output_dir, entities.MUNICIPAL_RESULTS, *municipal_records)
    write_entity_csv(output_dir, entities.STATE_RESULTS, *state_records)
    for entity in (
        entities.NATIONAL_GOALS,
        entities.STATE_GOALS,
        entities.MUNICIPAL_GOALS,
    ):
        write_entity_csv(
            output_dir, entity, result(sigla_uf="SP", rede="Pública", **_GOALS)
        )
    return str(output_dir)
