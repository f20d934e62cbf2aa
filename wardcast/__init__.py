"""wardcast: hospital demand and capacity planning on Spark.

From census projections, insurer rolls, planning assumptions and patient-level
history the package estimates future cases per diagnosis, stratum and care
pathway, and turns them into beds, operating theatres, consultation rooms,
emergency visits and support-service volumes.

Every operator is a DataFrame transformation built from native Spark
expressions.  :class:`wardcast.scenario.Scenario` wires them together over one
folder of source tables, and :mod:`wardcast.queries` exposes each result as a
function of ``(spark, root)``.
"""

__all__ = ["Scenario", "PlanningParams"]


def __getattr__(name):
    if name == "Scenario":
        from wardcast.scenario import Scenario

        return Scenario
    if name == "PlanningParams":
        from wardcast.params import PlanningParams

        return PlanningParams
    raise AttributeError(name)
